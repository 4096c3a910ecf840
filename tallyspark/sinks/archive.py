"""The append-only event archive: one document per message, nothing deduplicated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schemas import ARCHIVE
from tallyspark.sinks.target import Target


def document_id(ingest_time: Column, topic: Column, partition: Column, offset: Column, append: str = "") -> Column:
    """A 24-hex-digit document id: 8 digits of ingest epoch seconds, 16 of a position hash.

    The shape follows the archive's existing ids (time first, so ids sort roughly by arrival);
    the hash of topic, partition and offset makes it unique per log message. ``append`` names one
    append, so that appending a log again gives new ids, and a retried task the same. A message
    without a time counts as sent at the epoch.
    """
    seconds = F.lpad(F.lower(F.hex(F.coalesce(F.unix_seconds(ingest_time), F.lit(0)))), 8, "0")
    position = F.lpad(F.lower(F.hex(F.xxhash64(topic, partition, offset, F.lit(append)))), 16, "0")
    return F.concat(F.substring(seconds, -8, 8), position)


def append_documents(docs: DataFrame, archive: str | Target) -> None:
    """Appends documents to an archive: a Parquet path, or a table of a store. Existing documents stay untouched.

    Columns take the types that the archive already stores (its ids may be doubles or integers).
    """
    target = archive if isinstance(archive, Target) else Target(fmt="parquet", options={"path": archive})
    try:
        # A document store without any document reports no columns.
        stored = target.read(docs.sparkSession).schema or docs.schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = docs.schema
    target.write(docs.select(*(F.col(field.name).cast(field.dataType) for field in stored)))


def purge_archive(spark: SparkSession, archive: str | Target, schema=ARCHIVE) -> None:
    """Removes every document and keeps the archive, with its columns, in place."""
    target = archive if isinstance(archive, Target) else Target(fmt="parquet", options={"path": archive})
    target.purge(spark, schema)
