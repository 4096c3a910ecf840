"""Per-key count snapshots as the serving tables store them.

A stored snapshot has a text key, an INT count, a double average and an optional snapshot time.
Older writers stored keys as the text of a double (``11101.0``), newer ones as plain integers
(``11101``), so one key can appear under two texts; the migration maps both to one integer id
and flags such keys instead of merging them silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.events import scaled_average
from tallyspark.functions.ids import id_from_text, id_to_text


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _checked_int(total: Column) -> Column:
    """A count as INT; a count outside the INT range fails the job, whatever the session's
    ANSI setting, rather than wrapping or turning null."""
    in_range = total.between(INT_MIN, INT_MAX) | total.isNull()
    return F.when(in_range, total.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("count does not fit the INT column: "), total.cast("string")))
    )


def conform_aggregates(counts: DataFrame, key: str = "user_id", as_of=None) -> DataFrame:
    """Fits per-key counts to the serving table: text key, INT count, average, snapshot time.

    A count beyond the INT range raises an error rather than wrapping.
    """
    ts = F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(None).cast("timestamp")
    return counts.select(
        id_to_text(F.col(key)).alias(key),
        _checked_int(F.col("total_interactions")).alias("total_interactions"),
        F.col("average_interactions").cast("double").alias("average_interactions"),
        ts.alias("timestamp"),
    )


def stored_share(snapshot: DataFrame, key: str = "item_id") -> DataFrame:
    """Each stored row's fraction of the summed stored counts; keys are taken as stored."""
    total = snapshot.select(F.sum("total_interactions")).scalar()
    share = F.try_divide(F.col("total_interactions").cast("double"), total.cast("double"))
    return snapshot.select(key, "total_interactions", share.alias("share"))


def rescale_average(snapshot: DataFrame, key: str = "user_id", divisor: float = 1) -> DataFrame:
    """Recomputes each stored average as total / divisor (null total or zero divisor: null)."""
    return snapshot.select(
        key,
        "total_interactions",
        scaled_average(F.col("total_interactions"), divisor).alias("average_interactions"),
    )


def migrate_snapshot(snapshot: DataFrame, key: str = "user_id") -> DataFrame:
    """Maps each stored text key to its integer id and flags ids stored under several texts.

    ``conflicting`` comes from a per-id row count joined back on the id: an aggregate with a
    partial step, then a join of one row per id, rather than a window that would gather every
    row of an id into one task.
    """
    mapped = snapshot.select(
        F.col(key).alias("source_key"),
        id_from_text(F.col(key)).alias(key),
        F.col("total_interactions").cast("bigint").alias("total_interactions"),
        "average_interactions",
        "timestamp",
    )
    rows_per_id = mapped.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    joined = mapped.join(rows_per_id, on=key, how="left")
    return joined.select(
        "source_key",
        key,
        "total_interactions",
        "average_interactions",
        "timestamp",
        F.coalesce(F.col("_rows") > 1, F.lit(False)).alias("conflicting"),
    )


def snapshot_drift(snapshot: DataFrame, log_counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Stored snapshot against counts recomputed from the log, one row per id on either side."""
    stored = (
        migrate_snapshot(snapshot, key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.when(F.count(F.lit(1)) == 1, F.max("total_interactions")).alias("stored_total"),
        )
    )
    logged = log_counts.select(key, F.col("total_interactions").alias("log_total"))
    joined = stored.join(logged, on=key, how="full_outer")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    log_total = F.coalesce(F.col("log_total"), F.lit(0)).cast("bigint")
    matches = (stored_rows == 1) & F.coalesce(F.col("stored_total") == log_total, F.lit(False))
    return joined.select(
        key,
        stored_rows.alias("stored_rows"),
        F.col("stored_total").cast("bigint").alias("stored_total"),
        log_total.alias("log_total"),
        matches.alias("matches"),
    )
