"""Running counts moved to a new checkpoint with another number of parallel parts.

Spark fixes the number of state partitions when a checkpoint is made. To change it without reading old
messages again, the counts are taken from the old checkpoint's state and enter a new query as its first input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.events import scaled_average
from tallyspark.operators.messages import valid_events
from tallyspark.session import setting
from tallyspark.streaming.jobs import start_snapshot_query

PARTS = 16


def saved_counts(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """``key`` and ``events``: the counts in the state of a stopped count query, which stays as it is."""
    state = spark.read.format("statestore").load(checkpoint)
    # The state of a count is one number, however the query names it.
    count = state.schema["value"].dataType.names[0]
    return state.select(F.col("key")[key].alias(key), F.col("value")[count].alias("events"))


def carry_counts(spark: SparkSession, checkpoint: str, key: str, carried: str) -> None:
    """Writes the counts of a stopped query to the new folder ``carried``.

    The folder must not exist, since a query may have read it. To repeat a move, name another one.
    """
    saved_counts(spark, checkpoint, key).write.parquet(carried)


def start_carried_counts(
    log_stream: DataFrame,
    key: str,
    carried: str,
    snapshot: str,
    checkpoint: str,
    parts: int = PARTS,
    available_now: bool = False,
) -> StreamingQuery:
    """Goes on counting valid events per ``key`` from the carried counts, in ``parts`` parallel parts.

    The carried counts are read once, by the first micro-batch. Later starts with the same checkpoint keep its
    number of parts and go on where the last run stopped; they need the ``carried`` folder to be there.
    """
    spark = log_stream.sparkSession
    before = spark.readStream.schema(f"{key} long, events long").parquet(carried)
    new = valid_events(log_stream).select(key, F.lit(1).cast("long").alias("events"))
    total = before.unionByName(new).groupBy(key).agg(F.sum("events").alias("total_interactions"))
    counts = total.withColumn("average_interactions", scaled_average(F.col("total_interactions"), 1))
    with setting(spark, "spark.sql.shuffle.partitions", parts):
        return start_snapshot_query(counts, snapshot, checkpoint, f"{key}_carried_counts", available_now=available_now)
