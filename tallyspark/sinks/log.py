"""Publishing events to the interaction log as unkeyed UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyspark.functions.events import encode_event
from tallyspark.schemas import ENVELOPE
from tallyspark.sources.log import DEFAULT_TOPIC

# Offsets set aside for each micro-batch of a published stream.
STREAM_OFFSETS = 1 << 40


def to_messages(events: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One message per event: null key, the producer's JSON bytes as value, and the topic."""
    value = encode_event(F.col("user_id"), F.col("item_id"), F.col("interaction_type"), F.col("timestamp"))
    return events.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def _with_positions(messages: DataFrame, first: int) -> DataFrame:
    """Messages in the landed envelope. Each writing task is a partition of the log, with offsets from ``first``."""
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return messages.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        (in_task + F.lit(first)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _next_offset(messages: DataFrame, destination: str) -> int:
    """An offset above all that the landed log has."""
    try:
        last = messages.sparkSession.read.schema(ENVELOPE).parquet(destination).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def publish_events(
    events: DataFrame,
    destination: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
) -> int:
    """Writes one message per event and returns the number of messages delivered.

    With ``bootstrap_servers`` the messages go to Kafka (needs the Kafka connector); otherwise
    they are appended as envelope Parquet files under ``destination``. The count is observed
    during the write itself, so the events are not read twice.
    """
    delivered = Observation("delivered")
    messages = to_messages(events, topic).observe(delivered, F.count(F.lit(1)).alias("messages"))
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        _with_positions(messages, _next_offset(messages, destination)).write.mode("append").parquet(destination)
    return int(delivered.get["messages"])


def land_batch(messages: DataFrame, destination: str, batch: int) -> None:
    """Writes a micro-batch's messages to its own folder of a landed log; repeating it changes nothing."""
    # Every micro-batch has a range of offsets of its own, above those of any batch job so far.
    _with_positions(messages, (batch + 1) * STREAM_OFFSETS).write.mode("overwrite").parquet(f"{destination}/batch={batch}")


def publish_event_stream(
    events: DataFrame,
    destination: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    trigger: str | None = None,
):
    """Publishes a stream of events as log messages; returns the running query.

    With ``bootstrap_servers`` the messages go to Kafka (at least once); otherwise they land as
    envelope Parquet files under ``destination``, each event once: a micro-batch has a folder of its own,
    and one that is repeated after a failure replaces what it wrote. The query's progress reports the
    number of rows per micro-batch.
    """
    writer = to_messages(events, topic).writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    else:
        writer = writer.foreachBatch(lambda messages, batch: land_batch(messages, destination, batch))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
