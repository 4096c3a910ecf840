"""Counts per user and event date that grow by one day of messages at a time.

The table has a folder for each event date and, within it, one for each day of the log that added to
it. A run writes the folders of its own day only. It reads no earlier messages and no stored
counts, and a repeated run replaces what it wrote before with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.events import utc_date
from tallyspark.operators.messages import valid_events

DAYS = ("event_date", "ingest_date")


def messages_of_day(log: DataFrame, day: dt.date) -> DataFrame:
    """The messages that the broker got on a UTC date; other row groups aren't read."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))


def add_day(log: DataFrame, day: dt.date, path: str) -> None:
    """Adds the valid events that the log received on ``day`` to the counts at ``path``."""
    added = (
        valid_events(messages_of_day(log, day))
        .groupBy("user_id", utc_date(F.col("timestamp")).alias("event_date"))
        .agg(F.count("*").alias("interactions"))
        .withColumn("ingest_date", F.lit(day))
    )
    writer = added.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*DAYS).parquet(path)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """``user_id``, ``interactions``, ``event_date`` and ``ingest_date``; sum them up per user or date as needed."""
    return spark.read.schema("user_id long, interactions long, event_date date, ingest_date date").parquet(path)


def refresh_history(counts: DataFrame) -> DataFrame:
    """For each run and event date that it changed: what it added, and the date's totals right after it."""
    # A user is new to an event date in the first run that has one of their events of that date.
    first = Window.partitionBy("event_date", "user_id").orderBy("ingest_date")
    new = counts.withColumn("new", F.row_number().over(first) == 1)
    runs = new.groupBy(*DAYS).agg(F.sum("interactions").alias("added_interactions"), F.count_if("new").alias("new_users"))
    so_far = Window.partitionBy("event_date").orderBy("ingest_date")
    return runs.select(
        "ingest_date",
        "event_date",
        "added_interactions",
        F.sum("added_interactions").over(so_far).alias("interactions_after"),
        F.sum("new_users").over(so_far).alias("users_after"),
    )
