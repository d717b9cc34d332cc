"""Delivered text files: plain line scans, line-for-line staging and merged CSV parsing.

Flight files are staged by copying their lines unchanged; the staged folder
then holds many part files, some starting with the header line, some
repeating it mid-file and some without it. Reading such a folder as CSV
with a header option would drop each part's first line whatever it is, so
the merged scan reads lines, drops every line equal to the header wherever
it stands, and parses the rest with the CSV rules (quotes, doubled quotes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_HEADER
from flightdeck.sources.lines import clean_line


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files as text, header lines included, with the file it came from.

    Only a line feed ends a line, so carriage returns stay part of the text.
    Several paths or a glob read as one union of all their lines.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), "value")


def stage_text_lines(lines: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Copies lines unchanged into a folder of text part files on any Hadoop file system."""
    lines.select("value").write.mode(mode).option("lineSep", "\n").text(uri)


def parse_csv_lines(lines: DataFrame, columns: list[str] | None = None,
                    header: str | None = None) -> DataFrame:
    """CSV records of text lines, columns named and ordered as given, all text.

    A line equal to `header` (after one trailing carriage return is removed)
    is dropped wherever it stands, and so is an empty line; every other line
    is one record, also in files without a header. Quoted fields may hold
    commas and doubled quotes; an empty field is null and missing trailing
    fields are null.
    """
    columns = columns or FLIGHT_COLUMNS
    header = FLIGHT_HEADER if header is None and columns == FLIGHT_COLUMNS else header
    if header is None:
        header = ",".join(columns)
    clean = clean_line("value")
    kept = lines.where((clean != F.lit(header)) & (clean != F.lit("")))
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = kept.select(F.from_csv(clean, schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("_r"))
    return parsed.select(*[F.col("_r")[c].alias(c) for c in columns])


def read_merged_csv(spark: SparkSession, paths: str | list[str],
                    columns: list[str] | None = None, header: str | None = None) -> DataFrame:
    """Flight records of staged text folders with repeated or missing headers."""
    return parse_csv_lines(read_text_lines(spark, paths), columns, header)
