"""Tables that grow by deliveries, of which each counts as a whole or not at all.

The rows of a delivery go into partition folders of its own name, and a list of
its source files beside them. Then one marker file, created in a single step,
makes both count. A write that stopped at any moment, even while Spark was
moving finished files into place, left no marker: readers skip its rows, and
the next run writes them again. Nothing is moved or deleted, so this also holds
on object stores. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.session import path_exists

DELIVERY = "delivery"
_MARKERS = "_published"
_RECORDS = "_records"


def published_deliveries(spark: SparkSession, path: str) -> list[str]:
    """Names of the deliveries that count, oldest first; none if there is no such table."""
    if not path_exists(spark, f"{path}/{_MARKERS}"):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{_MARKERS}")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(status.getPath().getName() for status in found)


def delivery_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The source files of all deliveries that count, each with its delivery and what else was recorded, or None."""
    names = published_deliveries(spark, path)
    if not names:
        return None
    return spark.read.parquet(*[f"{path}/{_RECORDS}/{n}" for n in names])


def not_delivered(df: DataFrame, path: str, key: str = "file_name") -> DataFrame:
    """The rows of `df` whose source file no delivery holds yet."""
    known = delivery_records(df.sparkSession, path)
    return df if known is None else df.join(known.select(key).distinct(), key, "left_anti").select(*df.columns)


def _publish(spark: SparkSession, path: str, name: str) -> None:
    """Makes a delivery count, by one new file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{_MARKERS}/{name}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def publish_delivery(rows: DataFrame, records: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                     file_format: str = "parquet", **options: str) -> str | None:
    """Adds `rows` to the table at `path` in one step and returns the delivery's name.

    `records` lists the source files of the rows. If it is empty, nothing is
    added and the result is None.
    """
    spark = rows.sparkSession
    name = f"d{len(published_deliveries(spark, path)):08d}-{uuid.uuid4().hex}"
    record = f"{path}/{_RECORDS}/{name}"
    records.withColumn(DELIVERY, F.lit(name)).write.parquet(record)
    if spark.read.parquet(record).isEmpty():
        return None
    # Rows of a folder meet in few tasks; adaptive execution splits a folder with an outsized share.
    dealt = rows.hint("rebalance", *partition_by) if partition_by else rows
    dealt.withColumn(DELIVERY, F.lit(name)).write.mode("append").format(file_format) \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").options(**options) \
        .partitionBy(*partition_by, DELIVERY).save(path)
    _publish(spark, path, name)
    return name


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType, partition_by: tuple[str, ...] = (),
                    file_format: str = "parquet", **options: str) -> DataFrame:
    """The rows of all deliveries that count. Only their folders are listed, so a stopped attempt costs nothing."""
    folders = f"{path}/{'*/' * len(partition_by)}{DELIVERY}={{{','.join(published_deliveries(spark, path))}}}"
    pattern = spark._jvm.org.apache.hadoop.fs.Path(folders)
    if not pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern):
        return spark.createDataFrame([], schema)
    return spark.read.format(file_format).options(**options).option("basePath", path).schema(schema).load(folders) \
        .select(*schema.fieldNames())
