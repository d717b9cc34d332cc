"""The command-line jobs on the smallest tables."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from flightdeck.cli import main
from flightdeck.schema import PATH_FLIGHT_COLUMNS


def test_stage_report_export(spark, small_dir, tmp_path):
    staged = str(tmp_path / "staged")
    main(["stage", "--lines", f"{small_dir}/flight_lines.parquet", "--out", staged], spark)
    assert any(d.startswith("Year=") for d in os.listdir(staged))

    bulk = str(tmp_path / "bulk")
    main(["report", "--tables", small_dir, "--out", bulk, "--legacy-labels"], spark)
    lines = []
    for part in glob.glob(f"{bulk}/index_name=*/part-*"):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    assert lines and all(json.loads(x) for x in lines)

    spark.sql("CREATE DATABASE IF NOT EXISTS cli_checks")
    csv = str(tmp_path / "csv")
    main(["export", "--tables", small_dir, "--csv", csv, "--table", "cli_checks.Delays", "--cap", "500"],
         spark)
    table = spark.table("cli_checks.Delays")
    assert table.count() > 0
    assert table.select(*PATH_FLIGHT_COLUMNS).distinct().count() <= 500


def test_a_new_delivery_keeps_earlier_rows(spark, small_dir, tmp_path):
    lines, out = f"{small_dir}/flight_lines.parquet", str(tmp_path / "staged")
    main(["stage", "--lines", lines, "--out", out], spark)
    before = spark.read.parquet(out).count()
    more = spark.read.parquet(lines).where("value like '2006,%'").limit(1).withColumn("file_name", F.lit("ontime/2006/01/new.csv"))
    more.write.parquet(str(tmp_path / "more"))
    for _ in range(2):
        main(["stage", "--lines", str(tmp_path / "more"), "--out", out], spark)
    assert spark.read.parquet(out).count() == before + 1
