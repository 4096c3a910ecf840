"""A topic with every valid interaction once, in one format, for readers that don't want to clean the log themselves."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.events import utc_date
from tallyspark.operators.messages import valid_events
from tallyspark.schemas import RAW_KEY
from tallyspark.sinks.log import land_batch, to_messages

CLEAN_TOPIC = "output_topic_sink"
_PUBLISHED = "user_id long, interaction_type string, item_id long, timestamp timestamp, event_date date, batch long"


def _published_before(spark: SparkSession, published: str, batch: int, dates: list) -> DataFrame:
    """The events of some dates that earlier micro-batches have published."""
    try:
        rows = spark.read.schema(_PUBLISHED).parquet(published)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], _PUBLISHED)
    return rows.where((F.col("batch") < batch) & F.col("event_date").isin(*dates))


def publish_new_events(events: DataFrame, batch: int, published: str, destination: str, topic: str, servers: str | None) -> None:
    """Publishes those events of a micro-batch that no earlier one had, each once.

    ``published`` remembers them by event date, so however late a message is sent again, only the stored events
    of its date are read. A repeated micro-batch writes the same events to the same folders.
    """
    spark = events.sparkSession
    own = events.select(*RAW_KEY).distinct().withColumn("event_date", utc_date(F.col("timestamp"))).withColumn("batch", F.lit(batch).cast("long"))
    dates = [row.event_date for row in own.select("event_date").distinct().collect()]
    if not dates:
        return
    new = own.join(_published_before(spark, published, batch, dates), [*RAW_KEY, "event_date"], "left_anti")
    writer = new.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date", "batch").parquet(published)
    stored = spark.read.schema(_PUBLISHED).parquet(published).where((F.col("batch") == batch) & F.col("event_date").isin(*dates))
    messages = to_messages(stored, topic)
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        land_batch(messages, destination, batch)


def start_clean_topic(
    log_stream: DataFrame,
    destination: str,
    state: str,
    topic: str = CLEAN_TOPIC,
    bootstrap_servers: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts publishing the log's valid events, each once however many messages carry it.

    Messages go to Kafka if ``bootstrap_servers`` are given (at least once, should a micro-batch be repeated after
    a failure), or land as envelope files under ``destination``, exactly once. ``state`` is the folder of the
    checkpoint and of the published events; a restart with the same one goes on where the last run stopped.
    """
    state = state.rstrip("/")
    publish = lambda events, batch: publish_new_events(events, batch, f"{state}/published", destination, topic, bootstrap_servers)
    writer = valid_events(log_stream).writeStream.queryName("clean_topic").option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
