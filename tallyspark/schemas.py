"""Fixed schemas of the log envelope, the event and the stored tables."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One message of the interaction log as landed from the broker (Kafka's record layout).
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The parsed event, in the order the deployed parser emits its fields.
EVENT = StructType(
    [
        StructField("interaction_type", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
    ]
)
EVENT_FIELDS = tuple(f.name for f in EVENT.fields)

# The four columns that together form the raw table's key.
RAW_KEY = ("user_id", "interaction_type", "item_id", "timestamp")

# The raw event table as exported from the serving store (double ids, millisecond times).
STORED_RAW = StructType(
    [
        StructField("user_id", DoubleType()),
        StructField("interaction_type", StringType()),
        StructField("item_id", DoubleType()),
        StructField("timestamp", TimestampType()),
    ]
)


# The raw event table: integer ids, millisecond times, partitioned by the UTC event date.
RAW_TABLE = StructType(
    [
        StructField("user_id", LongType()),
        StructField("interaction_type", StringType()),
        StructField("item_id", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("event_date", DateType()),
    ]
)


def snapshot_schema(key: str) -> StructType:
    """Schema of a stored per-key count snapshot (``user_aggregates`` / ``item_aggregates``)."""
    return StructType(
        [
            StructField(key, StringType()),
            StructField("total_interactions", IntegerType()),
            StructField("average_interactions", DoubleType()),
            StructField("timestamp", TimestampType()),
        ]
    )


# An archived event document.
ARCHIVE = StructType(
    [
        StructField("_id", StringType()),
        StructField("interaction_type", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("user_id", DoubleType()),
        StructField("item_id", DoubleType()),
        StructField("ingest_timestamp", TimestampType()),
    ]
)
