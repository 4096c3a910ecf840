"""What users do over time: purchases credited to clicks, and who comes back from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of event time within which one task orders a user's events on an item.
CHUNK_SECONDS = 3600
# log2 of the hashes that a week's sketch keeps: a standard error of 0.4% of the users in either week.
WEEK_LG_K = 16


def purchase_attribution(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each purchase with the user's last click on the item at or before it; null if there is none.

    Events are ordered within chunks of time only. What earlier chunks contribute is one number each, so
    a user with a third of all events doesn't end up in one task. Repeated purchases give one row.
    """
    pair = ("user_id", "item_id")
    clicked = F.when(F.col("interaction_type") == "click", F.col("timestamp"))
    rows = events.where(F.col("interaction_type").isin("click", "purchase")).select(
        *pair,
        F.floor(F.unix_seconds("timestamp") / chunk_seconds).alias("chunk"),
        "timestamp",
        clicked.alias("clicked"),
    )
    # A purchase's own chunk, up to its time; equal times count.
    up_to_now = Window.partitionBy(*pair, "chunk").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("click_time", F.max("clicked").over(up_to_now)).where("clicked IS NULL")
    within = within.groupBy(*pair, "chunk", "timestamp").agg(F.max("click_time").alias("click_time"))

    chunks = rows.groupBy(*pair, "chunk").agg(F.max("clicked").alias("last"), F.bool_or(F.col("clicked").isNull()).alias("bought"))
    earlier = Window.partitionBy(*pair).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.withColumn("before", F.max("last").over(earlier)).where("bought").select(*pair, "chunk", "before")
    return within.join(before, [*pair, "chunk"]).select(
        *pair, F.col("timestamp").alias("purchase_time"), F.coalesce("click_time", "before").alias("click_time")
    )


def week_sketches(events: DataFrame) -> DataFrame:
    """Per week (from Monday, UTC) a sketch of the users with an event in it: ``week_start``, ``users``."""
    week = F.trunc(F.to_date("timestamp"), "week").alias("week_start")
    return events.groupBy(week).agg(F.theta_sketch_agg("user_id", F.lit(WEEK_LG_K)).alias("users"))


def returning_users(sketches: DataFrame) -> DataFrame:
    """For any two weeks about how many users were active in both, and how many in the earlier one only.

    ``sketches`` may hold several rows for a week, one from each batch of messages.
    """
    weeks = sketches.groupBy("week_start").agg(F.theta_union_agg("users", F.lit(WEEK_LG_K)).alias("users"))
    # At most as many weeks as the calendar has.
    known = sketches.select(F.collect_set("week_start")).scalar()
    earlier = weeks.withColumn("later_week_start", F.explode(known)).where("later_week_start > week_start")
    later = weeks.select(F.col("week_start").alias("later_week_start"), F.col("users").alias("later_users"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return earlier.join(later, "later_week_start").select(
        "week_start",
        "later_week_start",
        estimate(F.theta_intersection("users", "later_users")).alias("approx_returning"),
        estimate(F.theta_difference("users", "later_users")).alias("approx_lost"),
    )
