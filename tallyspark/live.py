"""The live job: counts, raw events and archive kept up to date from the message log.

    spark-submit --py-files tallyspark.zip tallyspark/live.py --kafka broker:29092 --work /shared/live \\
        --format org.apache.spark.sql.cassandra --option keyspace=interaction_data --option confirm.truncate=true

Runs until it is stopped or a query fails, and resumes from its checkpoints under ``--work``. The
serving tables are Parquet tables under ``--work`` unless ``--namespace`` names a catalog database or
``--format`` a connector.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import use_utc
from tallyspark.sinks.catalog import ITEM_SNAPSHOT, RAW_TABLE, USER_SNAPSHOT, create_serving_tables
from tallyspark.sinks.target import Target
from tallyspark.sources.log import DEFAULT_TOPIC, stream_log_files, stream_log_kafka
from tallyspark.streaming.jobs import FanoutTables, start_interaction_archive, start_interaction_fanout, supervise


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers of the message log")
    source.add_argument("--landing", metavar="FOLDER", help="folder that log files land in")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--starting-offsets", default="latest", help="where a first run on a topic starts")
    parser.add_argument("--work", required=True, help="shared folder for checkpoints, quarantine and file tables")
    store = parser.add_mutually_exclusive_group()
    store.add_argument("--namespace", help="catalog database of the serving tables; created if missing")
    store.add_argument("--format", help="connector of the serving store")
    parser.add_argument("--option", action="append", type=_pair, default=[], metavar="NAME=VALUE", help="connector option")
    parser.add_argument("--table-option", default="table", help="connector option that names the table")
    parser.add_argument("--archive", action="store_true", help="also archive every message, readable or not")
    parser.add_argument("--archive-format", help="connector of the archive; JSON files without it")
    parser.add_argument("--archive-option", action="append", type=_pair, default=[], metavar="NAME=VALUE")
    parser.add_argument("--trigger", help="time between micro-batches, such as '10 seconds'")
    parser.add_argument("--available-now", action="store_true", help="handle what the log holds, then end")
    return parser


def serving_tables(args: argparse.Namespace) -> FanoutTables:
    """Where the job writes, by its arguments."""

    def place(table: str) -> str | Target:
        if args.namespace:
            return Target(table=f"{args.namespace}.{table}")
        if args.format:
            return Target(fmt=args.format, options={**dict(args.option), args.table_option: table})
        return f"{args.work}/{table}"

    return FanoutTables(
        user_snapshot=place(USER_SNAPSHOT),
        item_snapshot=place(ITEM_SNAPSHOT),
        raw_table=place(RAW_TABLE),
        quarantine=f"{args.work}/quarantine",
        checkpoint_root=f"{args.work}/checkpoints",
    )


def read_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return stream_log_kafka(spark, args.kafka, args.topic, args.starting_offsets)
    return stream_log_files(spark, args.landing)


def main(argv: list[str] | None = None) -> int:
    args = arguments().parse_args(argv)
    args.work = args.work.rstrip("/")
    spark = use_utc(SparkSession.builder.appName("tallyspark-live").getOrCreate())
    if args.namespace:
        create_serving_tables(spark, args.namespace)
    tables = serving_tables(args)
    log = read_log(spark, args)
    queries = start_interaction_fanout(log, tables, args.trigger, args.available_now)
    if args.archive:
        connector = Target(fmt=args.archive_format, options=dict(args.archive_option)) if args.archive_format else None
        queries.append(
            start_interaction_archive(
                log, connector or f"{args.work}/archive", tables.checkpoint("interaction_archive"),
                fmt="json", available_now=args.available_now,
            )
        )
    supervise(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
