"""Column expressions for interaction messages: decoding, strict parsing, encoding and time.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
and works the same in batch and streaming plans. All time arithmetic goes through epoch
microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.ids import id_from_digits, id_from_double

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# An event time written as text: date, 'T' or a space, hours and minutes, optional seconds with
# up to six fraction digits, optional zone 'Z' or +HH:MM / -HH:MM (no zone means UTC).
ISO_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?\z"

# Epoch seconds accepted for an event time: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# A "timestamp" member with a number as its value.
_NUMBER_TIME = r'("timestamp"[ \t\r\n]*:[ \t\r\n]*)(-?[0-9][0-9.eE+-]*)'

# JSON whitespace around a top-level value.
_LEADING_BRACE = r"^[ \t\r\n]*\{"
_TRAILING_BRACE = r"\}[ \t\r\n]*\z"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def framed_payload(payload: Column) -> Column:
    """The payload parsed as the first element of an array whose second is the payload's hash.

    The JSON parser stops after the first value of a text. Only if the hash comes back as the second
    element was all of the payload read as the first.
    """
    is_object_text = payload.rlike(_LEADING_BRACE) & payload.rlike(_TRAILING_BRACE)
    framed = F.concat(F.lit("["), payload, F.lit(","), F.xxhash64(payload).cast("string"), F.lit("]"))
    return F.when(is_object_text, F.try_parse_json(framed))


def payload_document(framed: Column, payload: Column) -> Column:
    """The payload as a VARIANT when it is exactly one JSON object, else null.

    Broken JSON, arrays, bare numbers, plain text, empty and null payloads all give null, and so
    do an object that repeats a member and one followed by anything but white space. ``framed`` is
    a column made by ``framed_payload``.
    """
    whole = F.try_variant_get(framed, "$[1]", "bigint") == F.xxhash64(payload)
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


def member(doc: Column, name: str) -> Column:
    """One top-level member of a JSON document as a VARIANT; null when it is missing."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value.

    BIGINT for integer literals within 64 bits, STRING, DECIMAL(p,s) or DOUBLE for other numbers,
    VOID for JSON null, OBJECT<..>, ARRAY<..>, BOOLEAN; null when the value is missing.
    """
    return F.schema_of_variant(value)


def kind_integer(m: Column, kind: Column) -> Column:
    """The member as BIGINT when it is a JSON integer literal, else null."""
    return F.when(kind == "BIGINT", F.try_variant_get(m, "$", "bigint"))


def kind_whole_number(m: Column, kind: Column) -> Column:
    """The member as BIGINT when it denotes a whole number, else null.

    Besides integer literals these are numbers with a fraction or an exponent (``7.0``, ``1.1E4``),
    taken as the integer their double equals, and strings of digits (``"7"``), taken exactly.
    """
    # An integer literal just below -2^63 would round into the range as a double.
    fits = F.try_variant_get(m, "$", "decimal(38,0)") >= F.lit("-9223372036854775808").cast("decimal(38,0)")
    number = id_from_double(F.try_variant_get(m, "$", "double"))
    return (
        F.when(kind == "BIGINT", F.try_variant_get(m, "$", "bigint"))
        .when(kind == "DOUBLE", number)
        .when(kind.startswith("DECIMAL") & fits, number)
        .when(kind == "STRING", id_from_digits(F.try_variant_get(m, "$", "string")))
    )


def kind_string(m: Column, kind: Column) -> Column:
    """The member's string content when it is a JSON string, else null."""
    return F.when(kind == "STRING", F.try_variant_get(m, "$", "string"))


def kind_time(m: Column, kind: Column) -> Column:
    """Event time from an ISO-8601 JSON string or a JSON integer of epoch seconds, else null."""
    return F.when(kind == "STRING", iso_text_to_timestamp(F.try_variant_get(m, "$", "string"))).when(
        kind == "BIGINT", epoch_seconds_to_timestamp(F.try_variant_get(m, "$", "bigint"))
    )


def kind_time_text(m: Column, kind: Column, payload: Column) -> Column:
    """The text of the payload's ``timestamp`` member: a string's content or a number's literal.

    Other JSON types give null. Parsers round numbers, so the payload's number is put in quotes and
    read as a string.
    """
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(kind == "STRING", F.try_variant_get(m, "$", "string")).when(
        is_number, F.get_json_object(F.regexp_replace(payload, _NUMBER_TIME, '$1"$2"'), "$.timestamp")
    )


def iso_text_to_timestamp(text: Column) -> Column:
    """ISO-8601 event time text to TIMESTAMP, zoneless text read as UTC; anything else null.

    One regular-expression match validates the shape; the canonical text handed to the cast
    (``T`` separator, seconds, explicit zone) is then cut out with plain string functions,
    which is what keeps this cheap enough for every message of the log.
    """
    n = F.length(text)
    sign = F.substring(text, -6, 1)
    zone_len = F.when(text.endswith("Z"), F.lit(1)).when((sign == "+") | (sign == "-"), F.lit(6)).otherwise(F.lit(0))
    body_len = n - zone_len
    zone = F.when(zone_len == 0, F.lit("Z")).otherwise(F.substring(text, body_len + 1, 6))
    clock = F.substring(text, F.lit(12), body_len - 11)
    normalized = F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        clock,
        F.when(body_len == 16, F.lit(":00")).otherwise(F.lit("")),
        zone,
    )
    return F.when(text.rlike(ISO_EVENT_TIME), normalized.try_cast("timestamp"))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Whole epoch seconds to TIMESTAMP; values outside years 1 to 9999 give null."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


# --- time -------------------------------------------------------------------------------------


def truncate_to_millis(ts: Column) -> Column:
    """Drop precision below a millisecond, always toward the past."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MILLI)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def format_event_time(ts: Column) -> Column:
    """UTC time as ``yyyy-MM-ddTHH:mm:ss.ffffff``; the fraction is left out when it is zero."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    second_of_day = F.floor(of_day / MICROS_PER_SECOND)
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        two(F.floor(second_of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(second_of_day, F.lit(60))),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
    )


# --- encoding ---------------------------------------------------------------------------------

# Characters a JSON string may carry unescaped under ASCII-only output.
_PLAIN_JSON_TEXT = r'^[\x20-\x21\x23-\x5b\x5d-\x7e]*\z'
# Short escapes JSON defines for control characters.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _escape_char(c: Column) -> Column:
    code_units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    # One \uXXXX per UTF-16 code unit, so characters beyond the BMP become a surrogate pair.
    as_unicode = F.when(
        F.length(code_units) == 8,
        F.concat(F.lit("\\u"), F.substring(code_units, 1, 4), F.lit("\\u"), F.substring(code_units, 5, 4)),
    ).otherwise(F.concat(F.lit("\\u"), code_units))
    branch = F.when(c == '"', F.lit('\\"')).when(c == "\\", F.lit("\\\\"))
    for raw, escaped in _SHORT_ESCAPES.items():
        branch = branch.when(c == raw, F.lit(escaped))
    return branch.when(c.rlike(r"^[\x20-\x7e]\z"), c).otherwise(as_unicode)


def json_string_literal(text: Column) -> Column:
    """A string as an ASCII-only JSON string literal, quotes included.

    Quote and backslash are escaped, control characters use JSON's short escapes or ``\\uXXXX``,
    and every non-ASCII character is written as ``\\uXXXX``. Plain ASCII text, the common case,
    skips the per-character path.
    """
    escaped = F.array_join(F.transform(F.split(text, ""), _escape_char), "")
    body = F.when(text.rlike(_PLAIN_JSON_TEXT), text).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_event(user_id: Column, item_id: Column, interaction_type: Column, ts: Column) -> Column:
    """The producer's UTF-8 JSON bytes for one event, which parse back to the same event."""
    text = F.concat(
        F.lit('{"user_id": '),
        user_id.cast("string"),
        F.lit(', "item_id": '),
        item_id.cast("string"),
        F.lit(', "interaction_type": '),
        json_string_literal(interaction_type),
        F.lit(', "timestamp": "'),
        format_event_time(ts),
        F.lit('"}'),
    )
    return text.cast("binary")


# --- averages ---------------------------------------------------------------------------------


def scaled_average(total: Column, divisor: float = 1) -> Column:
    """Total divided by a constant divisor, as a double; null total or zero divisor give null."""
    return F.try_divide(total.cast("double"), F.lit(float(divisor)))
