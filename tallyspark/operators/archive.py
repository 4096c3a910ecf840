"""Reports over the append-only event archive.

Archived documents keep whatever the parser produced, unreadable messages included, and a
replayed micro-batch leaves copies that differ only in ``_id`` and ``ingest_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import id_from_double


def last_not_null(docs: DataFrame, keys: list[str], order: list[str], measures: dict[str, str]) -> DataFrame:
    """Per key: for each measure, its last non-null value in ``order`` (which must be unique).

    ``measures`` maps output names to input columns. Each measure is chosen on its own, so the
    values may come from different rows. ``max_by`` keeps one candidate per group and task, so a
    hot key is reduced before the shuffle.
    """
    order_key = F.struct(*order)
    aggs = [
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order_key)).alias(out) for out, src in measures.items()
    ]
    return docs.groupBy(*keys).agg(*aggs)


def last_known_activity(archive: DataFrame) -> DataFrame:
    """Per user: last non-null type, item and event time, in ingest order (``_id`` breaks ties)."""
    docs = archive.filter(F.col("user_id").isNotNull()).select(
        id_from_double(F.col("user_id")).alias("user_id"),
        "interaction_type",
        id_from_double(F.col("item_id")).alias("item_id"),
        "timestamp",
        "ingest_timestamp",
        "_id",
    )
    return last_not_null(
        docs,
        ["user_id"],
        ["ingest_timestamp", "_id"],
        {"last_interaction_type": "interaction_type", "last_item_id": "item_id", "last_event_time": "timestamp"},
    )


def archive_type_counts(archive: DataFrame) -> DataFrame:
    """Per exact type (null included): documents and distinct non-null users."""
    return archive.groupBy("interaction_type").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("user_id").alias("distinct_users")
    )


def replayed_documents(archive: DataFrame) -> DataFrame:
    """Events stored more than once: copies and the ingest-time range per event."""
    complete = archive.filter(
        F.col("interaction_type").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
    )
    grouped = complete.groupBy(
        "interaction_type",
        "timestamp",
        id_from_double(F.col("user_id")).alias("user_id"),
        id_from_double(F.col("item_id")).alias("item_id"),
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingest_timestamp").alias("first_ingest_time"),
        F.max("ingest_timestamp").alias("last_ingest_time"),
    )
    return grouped.filter(F.col("copies") >= 2)
