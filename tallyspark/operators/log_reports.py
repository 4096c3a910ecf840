"""Operational reports over the interaction log: delivery lag, repeated deliveries, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.events import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from tallyspark.operators.messages import parsed_messages

# Lag bands: name and exclusive upper bound in microseconds; each band starts where the
# previous one ends, the first at 0. Negative lags form the band "ahead".
LAG_BANDS = (
    ("under_1s", MICROS_PER_SECOND),
    ("under_1m", 60 * MICROS_PER_SECOND),
    ("under_1h", 3_600 * MICROS_PER_SECOND),
    ("under_1d", MICROS_PER_DAY),
)


def delivery_lag_report(events: DataFrame) -> DataFrame:
    """Per UTC broker date: valid events counted by lag band (broker time minus event time)."""
    lag = F.unix_micros(F.col("ingest_timestamp")) - F.unix_micros(F.col("timestamp"))
    staged = events.select(utc_date(F.col("ingest_timestamp")).alias("ingest_date"), lag.alias("_lag"))
    bands = [F.count_if(F.col("_lag") < 0).alias("ahead")]
    lower = 0
    for name, upper in LAG_BANDS:
        bands.append(F.count_if((F.col("_lag") >= lower) & (F.col("_lag") < upper)).alias(name))
        lower = upper
    bands.append(F.count_if(F.col("_lag") >= lower).alias("over_1d"))
    return staged.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("events"), *bands)


def repeated_messages(log: DataFrame) -> DataFrame:
    """Payloads delivered more than once, grouped by exact bytes, with count and time range.

    The log is read once and grouped once: each task first combines equal payloads, so a common one
    reaches the shuffle as one row per task. Validity is decided once per repeated payload.
    """
    grouped = (
        log.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_ingest_time"),
            F.max("timestamp").alias("last_ingest_time"),
        )
        .filter(F.col("deliveries") >= 2)
    )
    parsed = parsed_messages(grouped, ["deliveries", "first_ingest_time", "last_ingest_time"])
    return parsed.select(
        "payload", "deliveries", "first_ingest_time", "last_ingest_time", F.col("_valid").alias("valid")
    )


def _offset_blocks(log: DataFrame) -> DataFrame:
    """Per log partition and block of 32,768 offsets: what is there, with a bitmap of the block's offsets.

    Each task reduces its messages to blocks first, so single offsets are never shuffled.
    """
    number = F.col("offset") + 1  # the bitmap functions count from 1
    return log.groupBy("topic", "partition", F.bitmap_bucket_number(number).alias("block")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("present"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ingest_time"),
        F.max("timestamp").alias("last_ingest_time"),
    )


def partition_coverage(log: DataFrame) -> DataFrame:
    """Per topic and log partition: messages, offset range, missing and repeated offsets.

    Offsets of a partition run without gaps from its first position, so a gap means messages
    that never reached the landed log (the readers carry on past lost offsets by default).
    """
    grouped = _offset_blocks(log).groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.bitmap_count("present")).alias("_distinct"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("first_ingest_time").alias("first_ingest_time"),
        F.max("last_ingest_time").alias("last_ingest_time"),
    )
    return grouped.select(
        "topic",
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        (F.col("messages") - F.col("_distinct")).alias("repeated_offsets"),
        "first_ingest_time",
        "last_ingest_time",
    )


def _offsets_of(present: Column, block: Column) -> Column:
    """The offsets that a block's bitmap holds, ascending."""
    byte = lambda at: F.conv(F.hex(F.substring(present, at + 1, F.lit(1))), 16, 10).cast("int")
    first = (block - 1) * 32_768
    bits = F.transform(F.sequence(F.lit(0), F.lit(4095)), lambda at: F.struct(at.alias("at"), byte(at).alias("byte")))
    of_byte = lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(7)), lambda bit: F.getbit(b["byte"], bit) == 1), lambda bit: first + b["at"] * 8 + bit
    )
    return F.flatten(F.transform(F.filter(bits, lambda b: b["byte"] > 0), of_byte))


def lost_offset_ranges(log: DataFrame) -> DataFrame:
    """The ranges of offsets that are missing between a log partition's first and last message.

    They tell which part of the log to fetch again while the broker still has it. Only blocks of offsets with
    a gap inside are looked at offset by offset.
    """
    place = ["topic", "partition"]
    blocks = _offset_blocks(log.where("offset IS NOT NULL"))
    whole = F.bitmap_count("present") == F.col("last_offset") - F.col("first_offset") + 1
    runs = blocks.where(whole).select(*place, "first_offset", "last_offset")
    single = blocks.where(~whole).select(*place, F.explode(_offsets_of(F.col("present"), F.col("block"))).alias("first_offset"))
    runs = runs.unionByName(single.withColumn("last_offset", F.col("first_offset")))
    before = F.lag("last_offset").over(Window.partitionBy(*place).orderBy("first_offset"))
    return (
        runs.select(*place, (before + 1).alias("first_missing"), (F.col("first_offset") - 1).alias("last_missing"))
        .where("last_missing >= first_missing")
        .withColumn("lost_offsets", F.col("last_missing") - F.col("first_missing") + 1)
    )
