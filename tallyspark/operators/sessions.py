"""Sessions: each user's events split wherever event time pauses for longer than a gap.

The timeline is cut into chunks no longer than the gap, so no session breaks within a chunk. Events
are reduced to first time, last time and count per user and chunk, partly before any shuffle, and
only these rows, whose number is bounded by the time span, are ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.events import MICROS_PER_SECOND

SESSION_GAP_SECONDS = 30 * 60
CHUNK_SECONDS = 60


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """One row per session: user, first and last event time, and the session's events.

    A new session starts at a user's first event and at every event more than ``gap_seconds``
    after the user's previous event. Repeated events count; equal times never split a session.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    width = max(1, min(chunk_seconds * MICROS_PER_SECOND, gap))
    t = F.unix_micros(F.col("timestamp"))
    chunks = (
        events.select("user_id", t.alias("_t"), F.floor(t / width).alias("_chunk"))
        .groupBy("user_id", "_chunk")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_events"))
    )
    in_order = Window.partitionBy("user_id").orderBy("_chunk")
    pause = F.col("_first") - F.lag("_last").over(in_order)
    numbered = chunks.withColumn("_new", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_new").over(in_order)
    )
    sessions = numbered.groupBy("user_id", "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("_events").alias("interactions")
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "interactions",
    )
