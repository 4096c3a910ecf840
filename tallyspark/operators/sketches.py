"""Approximate answers with bounded error, for counts too large to compute exactly.

Distinct counts use the HyperLogLog sketches of Apache DataSketches (``hll_sketch_agg``). A
sketch starts as a compact list of hashes and turns into a fixed array of registers only once
a group has many distinct values, so the many small groups of a long tail stay small and exact
while large groups cost at most 2^lgK registers. The sketches are mergeable
(``hll_union_agg``), so per-day or per-batch sketches can be combined later. Quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.events import utc_date

# Sketch sizes, as log2 of the register count. Relative standard error is about 1.04 / 2^(lgK/2):
# 0.8% at 14 (estimates within 5% per item), 0.4% at 16 (within 2% per day).
ITEM_USERS_LG_K = 14
DAILY_USERS_LG_K = 16
# Rank accuracy of the quantile sketch: a rank error of at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter threshold as a fraction of all events.
HEAVY_HITTER_FRACTION = 0.01


def distinct_estimate(column: str, lg_k: int) -> Column:
    """Estimated number of distinct values of ``column`` in a group (a DataSketches HLL)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_users_per_item(events: DataFrame, lg_k: int = ITEM_USERS_LG_K) -> DataFrame:
    """Per item: estimated distinct users (at least 1 for any item with an event)."""
    estimate = distinct_estimate("user_id", lg_k)
    return events.groupBy("item_id").agg(F.greatest(estimate, F.lit(1)).alias("approx_distinct_users"))


def approx_daily_active_users(events: DataFrame, lg_k: int = DAILY_USERS_LG_K) -> DataFrame:
    """Per UTC event date: estimated distinct active users."""
    return events.groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(
        distinct_estimate("user_id", lg_k).alias("approx_users")
    )


def approx_total_quantiles(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: approximate median, 90th and 99th percentile of ``total_interactions``."""
    q = F.percentile_approx("total_interactions", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_items(item_counts: DataFrame, fraction: float = HEAVY_HITTER_FRACTION) -> DataFrame:
    """Items holding at least ``fraction`` of all events, with their counts.

    The per-item counts come from a partially aggregated group-by whose shuffle carries one row
    per item and task, so exact counts cost no more than a frequency sketch would at this key
    cardinality; the counts are exact, well inside any error allowance. The total is a scalar
    subquery.
    """
    total = item_counts.select(F.sum("total_interactions")).scalar()
    heavy = item_counts.filter(F.col("total_interactions") >= F.lit(fraction) * total)
    return heavy.select("item_id", F.col("total_interactions").alias("approx_count"))
