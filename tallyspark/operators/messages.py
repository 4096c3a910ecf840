"""Decoding, parsing and validation of interaction-log messages.

The log holds one row per message (``value`` bytes plus topic, partition, offset and broker
``timestamp``). Parsing is staged over a few projections so that each payload is parsed into a
VARIANT once and each JSON member is looked up once; Catalyst keeps the stages apart because
the parse expressions are not cheap to repeat, and whole-stage codegen fuses them into one loop.

A message is *valid* when all four event fields parse to non-null values. Valid messages are
the events every count and the raw table use; the rest form the quarantine.

The parsed messages pass through ``observe``, which records how many messages were parsed and
how many were valid (visible in query listeners and in streaming progress), and also keeps
the optimizer from pushing validity filters below the parse, where the parse expressions
would be inlined into the filter and evaluated again for every field.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.events import decode_payload as decode_value
from tallyspark.functions.events import (
    epoch_seconds_to_timestamp,
    framed_payload,
    iso_text_to_timestamp,
    json_kind,
    kind_integer,
    kind_string,
    kind_time,
    kind_time_text,
    member,
    payload_document,
    truncate_to_millis,
)
from tallyspark.schemas import EVENT_FIELDS

POSITION = ("topic", "partition", "offset")

# Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ("no_payload", "not_object", "user_id", "item_id", "interaction_type", "timestamp")

_KIND_NAMES = ("BIGINT", "integer", "STRING", "string", "BOOLEAN", "boolean", "VOID", "null")


def _with_document(log: DataFrame, keep: list[str]) -> DataFrame:
    """Stage 1 and 2: payload text, then the payload as a VARIANT object (or null)."""
    decoded = log.select(*keep, decode_value(F.col("value")).alias("payload"))
    framed = decoded.select(*keep, "payload", framed_payload(F.col("payload")).alias("_framed"))
    return framed.select(*keep, "payload", payload_document(F.col("_framed"), F.col("payload")).alias("_doc"))


def _with_members(df: DataFrame, keep: list[str], names: tuple[str, ...]) -> DataFrame:
    """Stage 3 and 4: each member as a VARIANT, then its JSON type."""
    looked_up = df.select(*keep, "payload", "_doc", *[member(F.col("_doc"), n).alias(f"_m_{n}") for n in names])
    return looked_up.select(
        *keep,
        "payload",
        "_doc",
        *[F.col(f"_m_{n}") for n in names],
        *[json_kind(F.col(f"_m_{n}")).alias(f"_k_{n}") for n in names],
    )


# Reads an id from a member and its JSON type.
IdReader = Callable[[Column, Column], Column]


def _with_values(staged: DataFrame, keep: list[str], read_id: IdReader) -> DataFrame:
    """Stage 5 and 6: typed values; the time member first as text or seconds, then a timestamp.

    The time text gets its own projection so that the several string functions reading it see
    a column, not a repeated variant lookup.
    """
    m, k = F.col("_m_timestamp"), F.col("_k_timestamp")
    readers = {"interaction_type": kind_string, "user_id": read_id, "item_id": read_id}
    values = staged.select(
        *keep,
        "payload",
        F.col("_doc").isNotNull().alias("_doc_ok"),
        *[read(F.col(f"_m_{n}"), F.col(f"_k_{n}")).alias(n) for n, read in readers.items()],
        kind_string(m, k).alias("_time_text"),
        kind_integer(m, k).alias("_time_seconds"),
    )
    timestamp = F.coalesce(
        iso_text_to_timestamp(F.col("_time_text")), epoch_seconds_to_timestamp(F.col("_time_seconds"))
    )
    return values.select(*keep, "payload", "_doc_ok", *readers, timestamp.alias("timestamp"))


def parsed_messages(
    log: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    metrics_name: str | None = None,
    read_id: IdReader = kind_integer,
) -> DataFrame:
    """Every message with ``payload`` text, the four event fields, ``_doc_ok`` and ``_valid``.

    ``keep`` names log columns carried through (for example the log position). One row per
    message; nothing is filtered. ``metrics_name`` names the observed message counts
    (``messages`` and ``valid_messages``); by default a unique name is used. ``read_id`` decides
    which JSON values count as ids (``kind_integer``, or the more lenient ``kind_whole_number``).
    """
    keep = list(keep)
    staged = _with_values(_with_members(_with_document(log, keep), keep, EVENT_FIELDS), keep, read_id)
    parsed = staged.select(*keep, "payload", "_doc_ok", *EVENT_FIELDS, is_valid().alias("_valid"))
    name = metrics_name or f"log_parse_{uuid.uuid4().hex[:8]}"
    return parsed.observe(
        name, F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_valid")).alias("valid_messages")
    )


def payload_fields(log: DataFrame) -> DataFrame:
    """Every top-level field of the payloads, with its kind of value, how often it occurs and since when.

    Only payloads that are one JSON object have fields; one that repeats a name is left out. Kinds are string,
    integer (written without fraction or exponent), number, boolean, null, object and array. Whole numbers
    beyond 64 bits count as integers, from 39 digits on as numbers.
    """
    docs = _with_document(log, ["timestamp"]).select("timestamp", "_doc").where("_doc IS NOT NULL")
    fields = docs.lateralJoin(log.sparkSession.tvf.variant_explode(F.col("_doc").outer())).select(
        "timestamp", F.col("key").alias("field_name"), json_kind(F.col("value")).alias("kind"), F.col("value").alias("_value")
    )
    kind = F.col("kind")
    beyond_64_bits = F.abs(F.try_variant_get("_value", "$", "double")) >= 2.0**63
    value_kind = (
        F.when(kind.isin("BIGINT", "STRING", "BOOLEAN", "VOID"), F.element_at(F.create_map(*map(F.lit, _KIND_NAMES)), kind))
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & beyond_64_bits, "integer")
        .otherwise("number")
    )
    return fields.groupBy("field_name", value_kind.alias("value_kind")).agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_ingest_time"),
        F.max("timestamp").alias("last_ingest_time"),
    )


def is_valid() -> Column:
    """True exactly when all four event fields are non-null."""
    cond = F.lit(True)
    for name in EVENT_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def decode_payload(log: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text, byte for byte; null stays null."""
    return log.select(decode_value(F.col("value")).alias("payload"))


def parse_events(log: DataFrame) -> DataFrame:
    """The four typed event fields per message, null where a field cannot be read."""
    return parsed_messages(log).select(*EVENT_FIELDS)


def json_to_struct(log: DataFrame) -> DataFrame:
    """Each message's payload parsed into one ``event`` struct, with its log position.

    The struct is null when the payload is null or empty.
    """
    parsed = parsed_messages(log, POSITION)
    empty = F.col("payload").isNull() | (F.col("payload") == "")
    event = F.when(~empty, F.struct(*EVENT_FIELDS))
    return parsed.select(*POSITION, event.alias("event"))


def parse_with_ingest_time(log: DataFrame) -> DataFrame:
    """The four event fields plus the broker time of the message as ``ingest_timestamp``."""
    renamed = log.withColumnRenamed("timestamp", "ingest_timestamp")
    return parsed_messages(renamed, ["ingest_timestamp"]).select(*EVENT_FIELDS, "ingest_timestamp")


def mark_valid(log: DataFrame) -> DataFrame:
    """Every message with its position, payload, parsed fields and a ``valid`` flag."""
    parsed = parsed_messages(log, POSITION)
    return parsed.select(*POSITION, "payload", *EVENT_FIELDS, F.col("_valid").alias("valid"))


def classify_messages(log: DataFrame) -> DataFrame:
    """Every message with position, broker time (``ingest_timestamp``), payload text, the four
    parsed fields and ``valid``: the single parse both outputs of a split are cut from."""
    parsed = parsed_messages(log.withColumnRenamed("timestamp", "ingest_timestamp"), [*POSITION, "ingest_timestamp"])
    return parsed.select(
        *POSITION, "ingest_timestamp", "payload", *EVENT_FIELDS, F.col("_valid").alias("valid")
    )


def split_rejects(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two outputs of one parse: valid events and rejected messages.

    Valid events carry the four fields, the log position and the broker time as
    ``ingest_timestamp``. Rejected messages carry the log position, the raw ``payload`` text and
    ``ingest_timestamp``. Persist or checkpoint ``log`` first when both outputs are consumed, so
    the log is read once.
    """
    classified = classify_messages(log)
    valid = classified.filter(F.col("valid")).select(*EVENT_FIELDS, *POSITION, "ingest_timestamp")
    rejected = classified.filter(~F.col("valid")).select(*POSITION, "payload", "ingest_timestamp")
    return valid, rejected


def valid_events(log: DataFrame) -> DataFrame:
    """The valid events of a log: four fields, log position and ``ingest_timestamp``."""
    return split_rejects(log)[0]


def rejected_messages(log: DataFrame) -> DataFrame:
    """The rejected messages of a log: position, raw payload text and ``ingest_timestamp``."""
    return split_rejects(log)[1]


def parse_event_time(log: DataFrame) -> DataFrame:
    """Each message's time member as text and as the parsed event time, with its position."""
    staged = _with_members(_with_document(log, list(POSITION)), list(POSITION), ("timestamp",))
    m, k = F.col("_m_timestamp"), F.col("_k_timestamp")
    return staged.select(*POSITION, kind_time_text(m, k, F.col("payload")).alias("time_text"), kind_time(m, k).alias("event_time"))


def truncate_event_times(log: DataFrame) -> DataFrame:
    """Per valid event: its position, parsed event time and the time truncated to milliseconds."""
    events = valid_events(log)
    return events.select(*POSITION, "timestamp", truncate_to_millis(F.col("timestamp")).alias("stored_timestamp"))


def reject_reason() -> Column:
    """The first reason that makes a parsed message unusable, or null for a valid message."""
    empty = F.col("payload").isNull() | (F.col("payload") == "")
    reason = F.when(empty, F.lit("no_payload")).when(~F.col("_doc_ok"), F.lit("not_object"))
    for name in REJECT_REASONS[2:]:
        reason = reason.when(F.col(name).isNull(), F.lit(name))
    return reason


def reject_reasons(log: DataFrame) -> DataFrame:
    """Rejected messages counted by the first reason that makes each unusable."""
    parsed = parsed_messages(log)
    reasons = parsed.select(reject_reason().alias("reason")).filter(F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
