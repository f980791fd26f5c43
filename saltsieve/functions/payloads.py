"""JSON serialization, parsing and validation of page views.

Spark's JSON reader is too lenient for validation: it ignores unknown fields and trailing content,
normalizes numbers (``1.50`` becomes ``1.5``) and returns nested values as strings. Because a view
is flat, its schema can be expressed as a regular expression, which Spark evaluates in generated
code. The few invalid payloads are also classified with regular expressions, so JSON validity does
not depend on a parser's limits on number length or nesting depth.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    coalesce,
    concat,
    exists,
    forall,
    get_json_object,
    is_valid_utf8,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

# Wire-format field names of a page view, in serialization order.
PLATFORM_FIELD = "platform"
USER_FIELD = "userId"

TOMBSTONE = "tombstone"
UNKNOWN_FIELD = "unknown_field"
_NOT_UTF8 = "not_utf8"

# Strict JSON tokens (RFC 8259). Possessive quantifiers keep matching linear in the payload size.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_BODY}"'
_BARE_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"

# A valid Unicode string. An escaped unpaired surrogate is legal JSON but has no UTF-8 encoding.
_UNICODE_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}'
    r'|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})*+"'
)


def _field_pattern(name: str) -> str:
    """Build a regex that captures a field's scalar value, allowing Unicode escapes in its name."""
    escaped = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return rf'"(?:{name}|{escaped})"{_WHITESPACE}:{_WHITESPACE}({_UNICODE_STRING}|{_BARE_SCALAR}|null)'


# Matches any valid view. Groups 1 and 2 capture the last platform and user values.
_VIEW_PATTERN = (
    rf"\A{_WHITESPACE}\{{{_WHITESPACE}"
    rf"(?:(?:{_field_pattern(PLATFORM_FIELD)}|{_field_pattern(USER_FIELD)})"
    rf'{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+'
    rf"\}}{_WHITESPACE}\z"
)

# Fast path for the common case: both fields in order, as unescaped ASCII strings. Individually
# listed characters compile to a bit table, which the JVM matches faster than ranges.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
_PLAIN_STRING = f'"[{re.escape(_PLAIN_CHARACTERS)}]*"'
_PLAIN_VIEW_PATTERN = rf'\A\{{"{PLATFORM_FIELD}": ?{_PLAIN_STRING}, ?"{USER_FIELD}": ?{_PLAIN_STRING}\}}\z'

# Validation placeholders for a string and for any other value. Neither can occur in valid JSON.
_A_STRING, _A_VALUE = "\x01", "\x02"
_ANY_PLACEHOLDER = f"[{_A_STRING}{_A_VALUE}]"
_MEMBER = f"{_A_STRING}:{_ANY_PLACEHOLDER}"
_INNERMOST_CONTAINER = rf"\[(?:{_ANY_PLACEHOLDER}(?:,{_ANY_PLACEHOLDER})*+)?\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+)?\}}"

# A segment is a bracket or the text between brackets. A flat field has any nested value truncated.
_JSON_SEGMENT = rf'(?:{_STRING}|[^"\[\]{{}}]++)++|[\[\]{{}}]'
_FLAT_FIELD = (
    rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}({_STRING}|{_BARE_SCALAR}|null|[\[{{])"
)
_OPENING, _CLOSING = ("[", "{"), ("]", "}")


def serialize_view(view: Column) -> Column:
    """Serialize a struct of ``platform`` and ``user_id`` as compact UTF-8 JSON, keeping null fields.

    A null struct produces a null payload, which consumers treat as a tombstone.
    """
    fields = struct(
        view["platform"].alias(PLATFORM_FIELD), view["user_id"].alias(USER_FIELD)
    )
    return when(view.isNotNull(), to_json(fields, {"ignoreNullFields": "false"})).cast(
        "binary"
    )


def is_valid_view(payload: Column) -> Column:
    """Check whether a payload is a valid view. The result is never null."""
    text = payload.cast("string")
    return text.isNotNull() & (text.rlike(_PLAIN_VIEW_PATTERN) | _matches_schema(text))


def parse_view(payload: Column) -> Column:
    """Parse a payload into a struct of ``platform`` and ``user_id``, or null if it is invalid."""
    text = payload.cast("string")
    # Fast path: extract the values of a plain view by splitting on quotes.
    plain_platform = substring_index(substring_index(text, '"', 4), '"', -1)
    plain_user = substring_index(substring_index(text, '"', -2), '"', 1)
    platform, user = (
        _decode_scalar(regexp_extract(text, _VIEW_PATTERN, group)) for group in (1, 2)
    )
    return when(
        text.rlike(_PLAIN_VIEW_PATTERN), _view_struct(plain_platform, plain_user)
    ).when(_matches_schema(text), _view_struct(platform, user))


def fault(payload: Column) -> Column:
    """Return the first validation error for a payload already known to be invalid."""
    text = payload.cast("string")
    return (
        when(text.isNull(), TOMBSTONE)
        .when(~is_valid_utf8(text), _NOT_UTF8)
        .when(~_is_strict_json(text), "not_json")
        .when(~text.rlike(rf"\A{_WHITESPACE}\{{"), "not_object")
        .otherwise(
            transform(array(extract_object_fields(payload)), _field_error_reason)[0]
        )
    )


def extract_object_fields(payload: Column) -> Column:
    """Extract the ``name`` and raw ``value`` of each top-level field in a strict JSON object.

    Nested values are truncated to their opening bracket.
    """

    def make_state(depth: Column, flat_text: Column) -> Column:
        return struct(depth.alias("depth"), flat_text.alias("flat"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth, flat_text = acc["depth"], acc["flat"]
        delta = (
            when(segment.isin(*_OPENING), 1)
            .when(segment.isin(*_CLOSING), -1)
            .otherwise(0)
        )
        return make_state(
            depth + delta,
            when(depth == 1, concat(flat_text, segment)).otherwise(flat_text),
        )

    def parse_field(field: Column) -> Column:
        name, value = (regexp_extract(field, _FLAT_FIELD, group) for group in (1, 2))
        return struct(
            coalesce(_decode_scalar(name), name).alias("name"), value.alias("value")
        )

    segments = regexp_extract_all(payload.cast("string"), lit(_JSON_SEGMENT), 0)
    flat_text = aggregate(segments, make_state(lit(0), lit("")), merge_segment)["flat"]
    return transform(regexp_extract_all(flat_text, lit(_FLAT_FIELD), 0), parse_field)


def unknown_field_names(fields: Column) -> Column:
    """Return the distinct unknown field names in ``extract_object_fields`` output, in byte order."""
    return sort_array(array_except(fields["name"], lit([PLATFORM_FIELD, USER_FIELD])))


def view_from_fields(fields: Column) -> Column:
    """Build a view from extracted fields, ignoring unknown ones; null if a known one is invalid."""

    def get_last_value(name: str) -> Column:
        last_field = try_element_at(
            F.filter(fields, lambda field: field["name"] == name), lit(-1)
        )
        return _decode_scalar(last_field["value"])

    def is_valid_field(field: Column) -> Column:
        is_known = field["name"].isin(PLATFORM_FIELD, USER_FIELD)
        return ~is_known | field["value"].rlike(
            rf"\A(?:{_UNICODE_STRING}|{_BARE_SCALAR}|null)\z"
        )

    view = _view_struct(get_last_value(PLATFORM_FIELD), get_last_value(USER_FIELD))
    return when(forall(fields, is_valid_field), view)


def _field_error_reason(fields: Column) -> Column:
    return (
        when(size(unknown_field_names(fields)) > 0, UNKNOWN_FIELD)
        .when(
            exists(fields, lambda field: field["value"].isin(*_OPENING)), "nested_value"
        )
        .otherwise(_NOT_UTF8)
    )


def _view_struct(platform: Column, user: Column) -> Column:
    return struct(platform.alias("platform"), user.alias("user_id"))


def _matches_schema(text: Column) -> Column:
    return is_valid_utf8(text) & text.rlike(_VIEW_PATTERN)


def _decode_scalar(token: Column) -> Column:
    """Unescape a JSON string. Return numbers and booleans verbatim, and null for anything else."""
    quoted = regexp_replace(token, rf"\A(?:{_BARE_SCALAR})\z", '"$0"')
    return get_json_object(concat(lit('{"text":'), quoted, lit("}")), "$.text")


def _is_strict_json(text: Column) -> Column:
    """Check whether a string is exactly one strict JSON value.

    Replace scalars with placeholders, then repeatedly collapse the innermost arrays and objects.
    Only well-formed containers match, so only valid JSON reduces to a single placeholder.
    """
    tokenized = regexp_replace(text, _ANY_PLACEHOLDER, "\x00")
    for pattern, placeholder in {
        _STRING: _A_STRING,
        f"{_BARE_SCALAR}|null": _A_VALUE,
        _WHITESPACE: "",
    }.items():
        tokenized = regexp_replace(tokenized, pattern, placeholder)

    def collapse_innermost(acc: Column, _: Column) -> Column:
        # Truncate once nothing more can be collapsed, so the remaining iterations are cheap.
        reduced = regexp_replace(acc, _INNERMOST_CONTAINER, _A_VALUE)
        return when(acc.rlike(_INNERMOST_CONTAINER), reduced).otherwise(
            left(acc, lit(2))
        )

    iterations = array_repeat(lit(0), regexp_count(text, lit(r"[\[{]")))
    return aggregate(iterations, tokenized, collapse_innermost).isin(
        _A_STRING, _A_VALUE
    )
