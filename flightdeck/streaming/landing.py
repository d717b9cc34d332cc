"""Streaming jobs over a landing folder of flight files.

Landed files arrive in a landing folder as Parquet files of raw lines
(file_name, line_no, value, landed_at), one file per landing, with the
file's modification time at its landing time. Spark's file source reads
them oldest first, about `BATCH_BYTES` per micro-batch, and records in
its checkpoint which files it has taken; Spark's file sink commits each
batch's output files in its own log. Together they give exactly-once
staging across stops and restarts: a restarted query resumes after the last
committed batch and readers of the output see only committed files.

Outputs that are not plain appends (running aggregates, the late-row
policy) are written per micro-batch into a folder partition named by the
batch id, replacing that partition; a batch replayed after a restart
overwrites its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions.columns import flight_date, is_late
from flightdeck.operators.enrich import enrich_flights
from flightdeck.session import path_exists
from flightdeck.sources.lines import fields_to_columns, parse_flight_lines, validate_lines, with_fields

LINE_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"
# Every micro-batch has a fixed cost, which a batch of many small files pays once.
BATCH_BYTES = 256 * 1024 * 1024


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw lines from the landing folder, whole files, oldest first.

    A micro-batch takes files of `BATCH_BYTES`, or `files_per_batch` of them if that is given.
    """
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option(*size)
              .option("latestFirst", "false")
              .option("maxFileAge", "36500d")
              .parquet(landing_dir))
    return stream.select("file_name", "line_no", "value", "landed_at")


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def stage_landed_stream(lines: DataFrame, staged_dir: str, checkpoint_dir: str,
                        once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Parses landed lines and appends the flight records to a Parquet folder, exactly once.

    With `once`, all files landed so far are processed in batches and the
    query stops (an incremental batch job); otherwise it keeps running and
    picks up new files every `interval`.
    """
    writer = (parse_flight_lines(lines).writeStream.format("parquet")
              .option("path", staged_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _finish(_trigger(writer, once, interval).start(), once)


def validate_landed_stream(lines: DataFrame, quarantine_dir: str, valid_dir: str,
                           checkpoint_dir: str, once: bool = True,
                           interval: str = "1 minute") -> list[StreamingQuery]:
    """Routes failing lines with their reason to a quarantine folder and stages the valid ones.

    Valid lines are parsed into flight records in `valid_dir`. Two queries
    share the source, each with its own checkpoint and sink log, so each
    output receives every line exactly once.
    """
    checked = validate_lines(lines)
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
    good = parse_flight_lines(checked.where(F.col("reason").isNull()).select(*lines.columns))
    queries = []
    for df, path, name in [(bad, quarantine_dir, "quarantine"), (good, valid_dir, "valid")]:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append"))
        queries.append(_trigger(writer, once, interval).start())
    return [_finish(q, once) for q in queries]


def carrier_delay_stream(lines: DataFrame, planes: DataFrame, carriers: DataFrame,
                         airports: DataFrame, result_dir: str, checkpoint_dir: str,
                         once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keeps late and total counts per carrier name up to date as files land.

    Parsed lines are enriched with the static lookups (broadcast, stream-static
    joins) and counted in Spark's state store. After each batch the whole
    result, one row per carrier name, is written into that batch's own
    partition of the result folder; readers take the newest batch, so a
    failure while writing never leaves readers with a partial result.
    """
    enriched = enrich_flights(parse_flight_lines(lines).drop("file_name", "line_no"),
                              planes, carriers, airports)
    counts = enriched.groupBy("Description").agg(
        F.count_if(is_late()).alias("late_flights"), F.count(F.lit(1)).alias("total_flights"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result_dir, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _finish(_trigger(writer, once, interval).start(), once)


def read_carrier_delay(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest per-carrier counts: carriers with a late flight, with their ratio."""
    df = spark.read.parquet(result_dir)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where((F.col("batch_id") == newest) & F.col("Description").isNotNull()
                    & (F.col("late_flights") > 0)) \
        .select("Description", "late_flights", "total_flights",
                (F.col("late_flights") / F.col("total_flights")).alias("ratio"))


@dataclass(frozen=True)
class MonthlyDelayFolders:
    counts: str
    dropped: str
    newest: str


def dated_rows(lines: DataFrame) -> DataFrame:
    """Data lines as (landed_at, flight date d, late flag); lines without a real date drop."""
    parsed = with_fields(lines).where(F.col("_kind") == "data")
    flights = parsed.select("landed_at", *fields_to_columns(F.col("_fields")))
    return flights.select("landed_at", flight_date().alias("d"), is_late().alias("late")) \
        .where(F.col("d").isNotNull())


def monthly_delay_stream(lines: DataFrame, folders: MonthlyDelayFolders, checkpoint_dir: str,
                         max_days_behind: int = 90, once: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Counts flights and late arrivals per flight month, dropping rows too far behind.

    A row is too late when its flight date lies more than `max_days_behind`
    days before the newest flight date of all files that landed strictly
    earlier. Spark's own watermark filters late rows against the watermark
    of an earlier micro-batch, which would let through rows the rule drops,
    so each batch applies the rule explicitly: the newest date before the
    batch comes from the per-landing maxima of committed batches, and within
    the batch a running maximum over its landings (ordered by landing time)
    extends it. Counts, dropped rows and per-landing maxima are written into
    the batch's own partition, so a replayed batch replaces its earlier
    attempt.
    """
    spark = lines.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.cache()
        landings = rows.groupBy("landed_at").agg(F.max("d").alias("newest")).cache()
        # Landing times are compared as epoch microseconds, so no value passes
        # through a local time zone on the driver.
        first = landings.agg(F.min(F.unix_micros("landed_at"))).first()[0]
        if first is not None:
            earlier = _committed_newest(spark, folders.newest, batch_id)
            is_before = F.unix_micros("landed_at") < F.lit(first)
            before = earlier.where(is_before).agg(F.max("newest")).first()[0]
            # Landings of this batch plus committed ones at the same instants,
            # with the newest date of all strictly earlier landings among them.
            known = landings.withColumn("_mine", F.lit(True)).unionByName(
                earlier.where(~is_before).withColumn("_mine", F.lit(False)))
            order = Window.orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
            marks = known.withColumn("_m", F.max("newest").over(order)).where("_mine") \
                .select("landed_at", "_m")
            if before is not None:
                marks = marks.withColumn("_m", F.greatest(F.col("_m"), F.lit(before)))
            judged = rows.join(F.broadcast(marks), "landed_at", "left").withColumn(
                "_late", F.coalesce(F.col("d") < F.date_sub("_m", max_days_behind), F.lit(False)))
            month = [F.year("d").alias("year"), F.month("d").alias("month")]
            _write_batch(judged.where(~F.col("_late")).groupBy(*month).agg(
                F.count(F.lit(1)).alias("flights"), F.count_if("late").alias("late")),
                folders.counts, batch_id)
            _write_batch(judged.where("_late").groupBy(*month).agg(
                F.count(F.lit(1)).alias("dropped_rows")), folders.dropped, batch_id)
            _write_batch(landings, folders.newest, batch_id)
        landings.unpersist()
        rows.unpersist()

    writer = dated_rows(lines).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _finish(_trigger(writer, once, interval).start(), once)


def _committed_newest(spark: SparkSession, newest_dir: str, batch_id: int) -> DataFrame:
    """Per-landing newest dates written by batches before `batch_id`."""
    schema = "landed_at timestamp, newest date, batch_id long"
    if not path_exists(spark, newest_dir):
        return spark.createDataFrame([], "landed_at timestamp, newest date")
    df = spark.read.schema(schema).parquet(newest_dir)
    return df.where(F.col("batch_id") < batch_id).select("landed_at", "newest")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a batch's rows into its own partition of `path`, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_monthly_delay(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Final monthly counts: the per-batch counts summed per flight month."""
    df = spark.read.parquet(counts_dir)
    out = df.groupBy("year", "month").agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "flights", "late",
                      (F.col("late") / F.col("flights")).alias("ratio"))


SCORED_COLUMNS = ["file_name", "line_no", "Year", "Month", "DayofMonth", "UniqueCarrier", "Origin",
                  "Dest", "CRSDepTime", "late_prob"]


def score_landed_stream(lines: DataFrame, model, scored_dir: str, checkpoint_dir: str,
                        once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Scores every parsed landed line with a fitted late-arrival pipeline as files land.

    The fitted pipeline (indexers, encoders, logistic regression) transforms
    the stream batch by batch; scores are appended to a Parquet folder
    exactly once.
    """
    from flightdeck.operators.models import score_late

    scored = score_late(model, parse_flight_lines(lines)).select(*SCORED_COLUMNS)
    writer = (scored.writeStream.format("parquet").option("path", scored_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _finish(_trigger(writer, once, interval).start(), once)
