"""Decode and encode page view messages. All functions support batch and streaming DataFrames.

A payload is a valid *view* if it is one strict UTF-8 JSON object with no fields other than
``platform`` and ``userId``, each a scalar or missing. Any other message is rejected with the first
reason that applies:

``tombstone``      the payload is null
``not_utf8``       the bytes are not valid UTF-8
``not_json``       the text is not exactly one strict JSON value
``not_object``     the value is an array, a scalar or JSON null
``unknown_field``  the object has an unexpected field
``nested_value``   ``platform`` or ``userId`` holds an object or an array

For duplicate fields, the last value is used. A nested value is invalid even if a later one replaces
it, because a parser that binds fields one by one fails at that point. An otherwise valid view with
an escaped unpaired surrogate in a value is also ``not_utf8``, since UTF-8 cannot encode it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    struct,
    when,
)

from saltsieve.functions import payloads


def decode_views(
    messages: DataFrame,
    *,
    fail_on_invalid: bool = False,
    fail_on_tombstone: bool = False
) -> DataFrame:
    """Return the messages that are valid views, with ``platform`` and ``user_id`` added.

    Other messages are dropped or, if the matching ``fail_on_*`` flag is set, fail the query with
    an error that reports their partition and offset.
    """
    payload = col("payload")
    predicate = isnotnull("_view")
    if fail_on_invalid or fail_on_tombstone:
        is_fatal = when(payload.isNull(), fail_on_tombstone).otherwise(fail_on_invalid)
        predicate = when(predicate, True).when(
            is_fatal, raise_error(_invalid_message_error())
        )
    return (
        messages.withColumn(
            "_view", _with_pushdown_barrier(payloads.parse_view(payload))
        )
        .filter(predicate)
        .select(*messages.columns, "_view.*")
    )


def try_decode(messages: DataFrame) -> DataFrame:
    """Decode every message, leaving ``platform`` and ``user_id`` null where ``is_invalid``."""
    parsed = messages.withColumn(
        "_view", _with_pushdown_barrier(payloads.parse_view(col("payload")))
    )
    return parsed.select(
        *messages.columns, "_view.*", isnull("_view").alias("is_invalid")
    )


def rejected_messages(
    messages: DataFrame, *, with_tombstones: bool = False
) -> DataFrame:
    """Return the messages that are not valid views, with their rejection ``reason`` added."""
    payload = col("payload")
    candidates = messages if with_tombstones else messages.filter(payload.isNotNull())
    return candidates.filter(~payloads.is_valid_view(payload)).withColumn(
        "reason", _with_pushdown_barrier(payloads.fault(payload))
    )


def recover_views(messages: DataFrame) -> DataFrame:
    """Decode messages rejected only for extra fields, listing those in ``unknown_fields``."""
    payload = col("payload")
    return (
        rejected_messages(messages)
        .filter(col("reason") == payloads.UNKNOWN_FIELD)
        .withColumn(
            "_fields", _with_pushdown_barrier(payloads.extract_object_fields(payload))
        )
        .withColumn(
            "_view", _with_pushdown_barrier(payloads.view_from_fields(col("_fields")))
        )
        .dropna(subset="_view")
        .withColumn("unknown_fields", payloads.unknown_field_names(col("_fields")))
        .select(*messages.columns, "_view.*", "unknown_fields")
    )


def encode_views(views: DataFrame) -> DataFrame:
    """Add a ``msg_key`` (the user id), a UTF-8 JSON ``payload`` and ``record_ts`` to each view."""
    return views.withColumns(
        {
            "msg_key": col("user_id").cast("binary"),
            "payload": payloads.serialize_view(struct("platform", "user_id")),
            "record_ts": coalesce("viewed_at", "arrived_at"),
        }
    )


def _with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot duplicate its evaluation."""
    return explode(array(expr))


def _invalid_message_error() -> Column:
    return format_string(
        "Message at offset %s of partition %s is not a page view: %s",
        "msg_offset",
        "partition_id",
        payloads.fault(col("payload")),
    )
