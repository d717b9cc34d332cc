"""Web pages written as WARC archives and read back.

Each page becomes an HTTP response in chunked transfer coding. A response
larger than one segment is cut: continuation records name the first record and
carry their number, the last one the total length. Pages with equal payloads
are stored once, as the page of the greatest id; the others are `revisit`
records that refer to it. The reader collects the segments of each origin,
orders them, checks that they are complete and undoes the chunks.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import work_path
from flightdeck.sources.tables import read_table

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
RECORDS_PER_FILE = 2_000
RECORD_END = b"\r\n\r\n"
DATE = "2000-01-01T00:00:00Z"

PAGE_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
               "payload_length long, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """Undoes chunked transfer coding; chunk extensions and trailers are ignored."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        chunk = body[end + 2:end + 2 + size]
        if len(chunk) < size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(chunk)
        at = end + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page_id: int | None, copy: int, url: str | None, payload: bytes, kept_id: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the line ends that close a record.

    `kept_id` is the page that stores the payload. `copy` tells rows of the
    same page id apart.
    """
    name = f"<urn:page:{'' if page_id is None else page_id}#{copy}>"
    common = {"WARC-Date": DATE, "WARC-Target-URI": None if url is None else " ".join(url.split())}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    digest = "sha1:" + payload_digest(payload)
    kind = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    if page_id != kept_id:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common, **kind,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": f"<urn:page:{kept_id}>"},
                      status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **common, **kind}, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        last = at + segment_bytes >= len(block)
        first = {"WARC-Type": "response", "WARC-Record-ID": name, **common, **kind}
        later = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}/{number}>", **common,
                 "WARC-Segment-Origin-ID": name, "WARC-Segment-Total-Length": len(block) if last else None}
        yield _record((later if number > 1 else first) | {"WARC-Segment-Number": number}, block[at:at + segment_bytes])


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes page_id, url and html of every row as gzipped WARC files into the new folder `path`.

    A null html is an empty payload. Repeated rows are written each.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("_digest", F.sha1("html"))
    kept = rows.groupBy("_digest").agg(F.max("page_id").alias("kept_id"))
    joined = rows.join(kept, "_digest").select(
        "page_id", "url", "html", "kept_id", F.monotonically_increasing_id().alias("copy"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, url, html, kept_id, copy in zip(*batch.columns):
                records = page_records(page_id.as_py(), copy.as_py(), url.as_py(), html.as_py().encode(),
                                       kept_id.as_py(), segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(list(records), pa.binary())], names=["record"])

    # A text line ends as a WARC record does; the bytes pass through unchanged.
    joined.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value")) \
        .write.option("lineSep", RECORD_END.decode()).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, gzipped or not."""
    if data[:2] == b"\x1f\x8b":
        plain = []
        while data:
            member = zlib.decompressobj(31)
            plain.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(plain)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        size = int(headers["content-length"])
        block = data[end + 4:end + 4 + size]
        if len(block) < size:
            raise ValueError(f"the record at byte {at} is cut short")
        yield headers, block
        at = end + 4 + size + len(RECORD_END)


def _page_number(name: str | None) -> int | None:
    number = name.removeprefix("<urn:page:").rstrip(">").split("#")[0] if name else ""
    return int(number) if number else None


def decode_response(headers: dict[str, str], block: bytes) -> tuple:
    """A page's row from its record's headers and whole block."""
    head, body = block.split(b"\r\n\r\n", 1)
    fields = {k.strip().lower(): v.strip() for k, v in (x.split(b":", 1) for x in head.split(b"\r\n")[1:])}
    row = (_page_number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
           _page_number(headers.get("warc-refers-to")))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        return *row, int(fields[b"content-length"]), digest, None
    payload = from_chunks(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    if payload_digest(payload) != digest:
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
    return *row, len(payload), digest, payload


def join_segments(segments: list[tuple[int, bytes, int | None]]) -> bytes:
    """The block of segments (number, block, total length if last), given in any order."""
    ordered = sorted(segments, key=lambda s: s[0])
    block = b"".join(s[1] for s in ordered)
    if [s[0] for s in ordered] != list(range(1, len(ordered) + 1)) or ordered[-1][2] != len(block):
        raise ValueError("segments are missing or their total length is wrong")
    return block


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split(" ")[0] for f in PAGE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per page of the WARC files in `path`; a revisit has no payload of its own.

    Missing segments, cut records and wrong digests raise an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                for headers, block in parse_records(data.as_py()):
                    if "warc-segment-number" not in headers:
                        row = decode_response(headers, block)
                        yield _page_batch([row if with_payload else (*row[:-1], None)])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["origin", "number", "total", "headers", "block"]
        for batch in batches:
            for data in batch.column(0):
                for headers, block in parse_records(data.as_py()):
                    if number := headers.get("warc-segment-number"):
                        total = headers.get("warc-segment-total-length")
                        yield pa.RecordBatch.from_arrays([
                            pa.array([headers.get("warc-segment-origin-id", headers["warc-record-id"])]),
                            pa.array([int(number)]), pa.array([int(total) if total else None], pa.int64()),
                            pa.array([list(headers.items()) if number == "1" else None],
                                     pa.map_(pa.string(), pa.string())),
                            pa.array([block], pa.binary())], names=names)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in batch.column(0):
                held = segments.as_py()
                headers = next((dict(s["headers"]) for s in held if s["headers"]), None)
                if headers is None:
                    raise ValueError("the first segment of a record is missing")
                row = decode_response(headers, join_segments([(s["number"], s["block"], s["total"]) for s in held]))
                yield _page_batch([row if with_payload else (*row[:-1], None)])

    segments = files.mapInArrow(parts, "origin string, number long, total long, headers map<string,string>, block binary")
    grouped = segments.groupBy("origin").agg(F.collect_list(
        F.struct("number", "total", "headers", "block")).alias("segments")).select("segments")
    return files.mapInArrow(whole, PAGE_SCHEMA).union(grouped.mapInArrow(reassemble, PAGE_SCHEMA))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back: payload sizes and digests, and what revisits refer to."""
    path = work_path(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return read_archive(spark, path, with_payload=False).select(
        "page_id", F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
