"""Command-line entry for the batch and streaming jobs.

    python -m flightdeck stage   --lines T/flight_lines.parquet --out OUT [--mode append]
    python -m flightdeck stage   --files 'RAW/*.csv.bz2' --lookups RAW --out T
    python -m flightdeck report  --tables T --out OUT [--legacy-labels] [--es-nodes HOST:PORT]
    python -m flightdeck export  --tables T --csv OUT [--table Delays] [--cap 100000]
    python -m flightdeck stream  --landing DIR --out OUT --checkpoint DIR [--once]

`--tables` is a folder holding flights, planes, carriers and airports as
Parquet. Use `spark-submit -m flightdeck` or any session settings on a
cluster; the session is taken from the environment when one exists.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from flightdeck.operators.paths import EXPORT_ROW_CAP, capped_route_paths
from flightdeck.operators.reports import all_reports
from flightdeck.operators.enrich import enrich_flights
from flightdeck.plans.export import export_route_paths, publish_reports
from flightdeck.plans.staging import append_new_files, stage_deliveries, stage_parsed_flights
from flightdeck.session import RECOMMENDED_CONF
from flightdeck.sources.tables import read_flight_tables
from flightdeck.streaming.landing import landed_lines, stage_landed_stream

log = logging.getLogger("flightdeck")


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("flightdeck")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def stage(spark: SparkSession, args) -> None:
    if args.files:
        report = stage_deliveries(spark, args.files, args.lookups, args.out)
        log.warning("staged tables at %s; %d lines had other than 29 fields", args.out, report.malformed_lines)
        return
    lines = spark.read.parquet(args.lines)
    report = append_new_files(lines, args.out) if args.mode == "append" else stage_parsed_flights(lines, args.out, args.mode)
    log.warning("staged flights by year at %s; %d lines had other than 29 fields",
                report.path, report.malformed_lines)


def report(spark: SparkSession, args) -> None:
    t = read_flight_tables(spark, args.tables)
    reports = all_reports(enrich_flights(t.flights, t.planes, t.carriers, t.airports),
                          legacy_labels=args.legacy_labels).cache()
    es = {"es.nodes": args.es_nodes} if args.es_nodes else None
    publish_reports(reports, bulk_path=args.out, es_options=es, mode=args.mode)


def export(spark: SparkSession, args) -> None:
    t = read_flight_tables(spark, args.tables)
    cap = None if args.cap is not None and args.cap <= 0 else args.cap
    paths = capped_route_paths(t.flights, t.planes, t.carriers, t.airports, cap)
    export_route_paths(paths, args.csv, args.table or None, args.mode)


def stream(spark: SparkSession, args) -> None:
    stage_landed_stream(landed_lines(spark, args.landing, args.files_per_batch), args.out,
                        args.checkpoint, once=args.once, interval=args.interval)
    if not args.once:
        spark.streams.awaitAnyTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flightdeck", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("stage", help="parse landed lines and store flights partitioned by year")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet table of landed lines")
    source.add_argument("--files", help="path or glob of raw flight files; --out is then the folder of all tables")
    s.add_argument("--lookups", help="folder with planes.csv, carriers.csv and airports.csv, for --files")
    s.add_argument("--out", required=True)
    s.add_argument("--mode", default="append",
                   help="append adds files not staged yet; overwrite replaces the years that the lines hold")
    r = sub.add_parser("report", help="compute the seven delay reports and publish them")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True, help="folder for bulk-index files")
    r.add_argument("--legacy-labels", action="store_true")
    r.add_argument("--es-nodes", default=None)
    r.add_argument("--mode", default="errorifexists")
    e = sub.add_parser("export", help="write route paths as CSV and a catalog table")
    e.add_argument("--tables", required=True)
    e.add_argument("--csv", required=True)
    e.add_argument("--table", default="Delays")
    e.add_argument("--cap", type=int, default=EXPORT_ROW_CAP, help="0 exports every flight")
    e.add_argument("--mode", default="errorifexists")
    st = sub.add_parser("stream", help="stage files as they land, exactly once")
    st.add_argument("--landing", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--files-per-batch", type=int, help="by default batches are bounded by size")
    st.add_argument("--interval", default="1 minute")
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


JOBS = {"stage": stage, "report": report, "export": export, "stream": stream}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    JOBS[args.job](spark or _session(), args)
