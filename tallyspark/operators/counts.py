"""Counts over valid interaction events.

Every count here is a hash aggregate with a map-side partial step, so a hot key (a load-test
user sending a tenth of all messages, or the few most popular items) is collapsed to one row per
task before the shuffle and cannot overload a reducer. Shares divide by a grand total computed
as a scalar subquery, which Spark evaluates once and broadcasts as a literal: no join and no
single-partition window over the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.events import scaled_average, utc_date, utc_hour_start


def count_by(events: DataFrame, key: str, divisor: float = 1) -> DataFrame:
    """Per key: ``total_interactions`` (every event, repeats included) and the scaled average.

    Works unchanged on a streaming DataFrame (complete or update output mode).
    """
    totals = events.groupBy(key).agg(F.count(F.lit(1)).alias("total_interactions"))
    return totals.select(
        key, "total_interactions", scaled_average(F.col("total_interactions"), divisor).alias("average_interactions")
    )


def user_interaction_counts(events: DataFrame, divisor: float = 1) -> DataFrame:
    """All-time interactions per user, with the average column the serving table carries."""
    return count_by(events, "user_id", divisor)


def item_interaction_counts(events: DataFrame, divisor: float = 1) -> DataFrame:
    """All-time interactions per item, with the average column the serving table carries."""
    return count_by(events, "item_id", divisor)


def grand_total(counts: DataFrame, column: str = "total_interactions") -> Column:
    """The sum of a count column as a scalar subquery (null when there are no rows)."""
    return counts.select(F.sum(column)).scalar()


def with_share(counts: DataFrame, column: str = "total_interactions") -> DataFrame:
    """Adds ``share``: the row's count over the sum of all counts; null when the sum is 0."""
    total = grand_total(counts, column)
    return counts.withColumn("share", F.try_divide(F.col(column).cast("double"), total.cast("double")))


def count_extremes(counts: DataFrame) -> DataFrame:
    """One row: largest, smallest and summed count (sum 0 and null extremes when empty)."""
    return counts.agg(
        F.max("total_interactions").alias("max_interactions"),
        F.min("total_interactions").alias("min_interactions"),
        F.coalesce(F.sum("total_interactions"), F.lit(0)).cast("bigint").alias("total_interactions"),
    )


def top_by_count(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the largest counts, ties to the smaller key, ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n with a final merge of n rows per
    partition; the rank window runs over those n rows only.
    """
    order = [F.col("total_interactions").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *top.columns)


def average_per_active_day(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: events divided by the number of distinct UTC event dates."""
    return events.groupBy(key).agg(
        (F.count(F.lit(1)) / F.count_distinct(utc_date(F.col("timestamp")))).alias("avg_per_active_day")
    )


def interaction_type_counts(events: DataFrame) -> DataFrame:
    """Per exact interaction type string: interactions and distinct users."""
    return events.groupBy("interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("user_id").alias("distinct_users")
    )


def user_item_type_counts(events: DataFrame) -> DataFrame:
    """Per (user, item, type): interactions and the first and last event time."""
    return events.groupBy("user_id", "item_id", "interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.min("timestamp").alias("first_event_time"),
        F.max("timestamp").alias("last_event_time"),
    )


def daily_interaction_counts(events: DataFrame) -> DataFrame:
    """Per UTC event date and type: interactions, distinct users and distinct items."""
    return events.groupBy(utc_date(F.col("timestamp")).alias("event_date"), "interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("item_id").alias("distinct_items"),
    )


def purchase_conversion_by_item(events: DataFrame) -> DataFrame:
    """Per item: exact-spelling views, clicks and purchases, and purchases per view."""
    t = F.col("interaction_type")
    counts = events.groupBy("item_id").agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "click").alias("clicks"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    conversion = F.try_divide(F.col("purchases").cast("double"), F.col("views").cast("double"))
    return counts.withColumn("conversion", conversion)


def distinct_users_per_item(events: DataFrame) -> DataFrame:
    """Per item: exact distinct users and the item's interaction count."""
    return events.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("distinct_users"), F.count(F.lit(1)).alias("interactions")
    )


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time and broker time, and the interaction count."""
    return events.groupBy("user_id").agg(
        F.min("timestamp").alias("first_event_time"),
        F.max("timestamp").alias("last_event_time"),
        F.min("ingest_timestamp").alias("first_ingest_time"),
        F.max("ingest_timestamp").alias("last_ingest_time"),
        F.count(F.lit(1)).alias("interactions"),
    )


def type_spellings(events: DataFrame) -> DataFrame:
    """Per type spelling: its normalized form (trimmed, lower case), count and share of that form.

    Both the per-spelling counts and the per-form totals are partial aggregates; the join pairs
    each spelling with its form's single total row.
    """
    normalized = F.lower(F.trim(F.col("interaction_type")))
    spelled = events.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("interactions"))
    spelled = spelled.select(normalized.alias("normalized_type"), "interaction_type", "interactions")
    totals = spelled.groupBy("normalized_type").agg(F.sum("interactions").alias("_form_total"))
    joined = spelled.join(totals, on="normalized_type", how="left")
    share = F.col("interactions") / F.col("_form_total")
    return joined.select("normalized_type", "interaction_type", "interactions", share.alias("share"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per first-activity UTC date (cohort) and days since it: the cohort's users active that day.

    Works on distinct (user, day) pairs, which a partial aggregate produces before any shuffle,
    so a very active user adds one row per active day, not one per event.
    """
    user_days = events.select("user_id", utc_date(F.col("timestamp")).alias("day")).distinct()
    joined = user_days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    return joined.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("active_users")
    )


def hourly_interaction_counts(events: DataFrame) -> DataFrame:
    """Per UTC event-time hour and exact type: interactions and distinct users (a time series)."""
    return events.groupBy(utc_hour_start(F.col("timestamp")).alias("event_hour"), "interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("user_id").alias("distinct_users")
    )


def purchase_funnel(events: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per item: users who viewed it, then clicked it, then purchased it, by event time.

    A click counts from the user's first view of the item on, a purchase from the first such click
    on. Events are ordered within chunks of time only, and a user and item's chunks are then put together from
    a few times each, so that one very active pair is no single task's work.
    """
    t, at = F.col("interaction_type"), F.col("timestamp")
    pair = ["item_id", "user_id"]
    rows = events.select(*pair, "interaction_type", "timestamp", F.floor(F.unix_seconds("timestamp") / chunk_seconds).alias("chunk"))
    up_to_now = Window.partitionBy(*pair, "chunk").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    viewed = F.max(t == "view").over(up_to_now)
    chunks = rows.withColumn("_viewed", viewed).groupBy(*pair, "chunk").agg(
        F.bool_or(t == "view").alias("viewed"),
        F.min(F.when(t == "click", at)).alias("any_click"),
        F.min(F.when((t == "click") & F.col("_viewed"), at)).alias("later_click"),
        F.max(F.when(t == "purchase", at)).alias("purchased"),
    )
    first_view = F.min(F.when(F.col("viewed"), F.col("chunk"))).over(Window.partitionBy(*pair))
    clicked = F.when(F.col("chunk") > F.col("_first"), F.col("any_click")).when(F.col("chunk") == F.col("_first"), F.col("later_click"))
    steps = chunks.withColumn("_first", first_view).groupBy(*pair).agg(
        F.min("_first").alias("viewed"), F.min(clicked).alias("clicked"), F.max("purchased").alias("purchased")
    )
    return steps.groupBy("item_id").agg(
        F.count("viewed").alias("viewers"),
        F.count("clicked").alias("clickers"),
        F.count_if(F.col("purchased") >= F.col("clicked")).alias("buyers"),
    )
