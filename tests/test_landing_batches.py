"""How landed files are dealt to the micro-batches of a stream."""

from __future__ import annotations

import pytest

from flightdeck.streaming.landing import LINE_SCHEMA, carrier_delay_stream, landed_lines, read_carrier_delay

FLIGHT = "2008,1,3,4,{n},900,1100,1100,AA,1,N1,60,60,50,{delay},0,AAA,BBB,100,5,5,0,,0,,,,,"


@pytest.mark.parametrize("files_per_batch, batches", [(None, 1), (30, 2)])
def test_small_files_share_a_batch(spark, tmp_path, files_per_batch, batches):
    landing, result = str(tmp_path / "landing"), str(tmp_path / "result")
    rows = [(f"f{n}", 1, FLIGHT.format(n=n, delay=20 * (n % 2)), None) for n in range(60)]
    spark.createDataFrame(rows, LINE_SCHEMA).repartitionByRange(60, "file_name").write \
        .option("maxRecordsPerFile", 1).parquet(landing)
    planes = spark.createDataFrame([("N1", *"abcd", "e", "f", "g", "1999")], "tailnum string, type string, manufacturer string, "
                                   "issue_date string, model string, status string, aircraft_type string, engine_type string, year string")
    carriers = spark.createDataFrame([("AA", "American")], "Code string, Description string")
    airports = spark.createDataFrame([(c, *"abcdef") for c in ("AAA", "BBB")],
                                     "iata string, airport string, city string, state string, country string, lat string, long string")
    carrier_delay_stream(landed_lines(spark, landing, files_per_batch), planes, carriers, airports, result, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(result).select("batch_id").distinct().count() == batches
    assert [tuple(r) for r in read_carrier_delay(spark, result).collect()] == [("American", 30, 60, 0.5)]
