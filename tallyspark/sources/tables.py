"""The stored tables, each read whole with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import ARCHIVE, ENVELOPE, STORED_RAW, snapshot_schema
from tallyspark.sinks.target import Target

# Table names inside a data folder; each is read as ``<folder>/<name>.parquet``.
LOG = "interaction_log"
RAW = "raw_interactions"
ARCHIVE_TABLE = "interaction_archive"
USER_SNAPSHOT = "user_aggregates"
ITEM_SNAPSHOT = "item_aggregates"

SCHEMAS = {
    LOG: ENVELOPE,
    RAW: STORED_RAW,
    ARCHIVE_TABLE: ARCHIVE,
    USER_SNAPSHOT: snapshot_schema("user_id"),
    ITEM_SNAPSHOT: snapshot_schema("item_id"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def raw_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def scan_event_archive(spark: SparkSession, archive: str | Target, fmt: str = "parquet") -> DataFrame:
    """Every archived document, unchanged.

    The archive is a table of a store, or a path to Parquet or JSON documents (``fmt``). Parquet keeps the
    id type it was written with.
    """
    if isinstance(archive, Target):
        return archive.read(spark).select(*ARCHIVE.names)
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(ARCHIVE)
    return reader.load(archive).select(*ARCHIVE.names)


def scan_snapshot(spark: SparkSession, snapshot: str | Target, key: str) -> DataFrame:
    """A whole stored count snapshot, unchanged: keys are not parsed or merged."""
    if isinstance(snapshot, Target):
        return snapshot.read(spark).select(*snapshot_schema(key).names)
    return spark.read.schema(snapshot_schema(key)).parquet(snapshot)
