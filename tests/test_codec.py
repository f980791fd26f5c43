"""Test decoding against Python's JSON parser. All payloads, valid or malformed, are synthetic."""

import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from saltsieve import schemas
from saltsieve.functions.payloads import serialize_view
from saltsieve.operators import codec
from tests.datasets import to_tuples
from tests.traffic import (
    MALFORMED_PAYLOADS,
    to_arrow_table,
    make_message,
    make_payload,
    view,
)

EDGE_CASE_PAYLOADS = [
    b"{}",
    b" \t{\r\n}\n",
    b'{"userId":"1","platform":"a"}',
    b'{"platform":"a","platform":"b","userId":"1","userId":null}',
    b'{"platform":"null","userId":"true"}',
    b'{"platform":1.50,"userId":-0E+3}',
    b'{"userId":123456789012345678901234567890}',
    b'{"pl\\u0061tform":"\\u00e9\\n\\/","\\u0075ser\\u0049d":"\\ud83e\\udd89"}',
    b'{"platform":"a\\",\\"userId\\":\\"b"}',
    b'{"platform":{"a":1},"platform":"b"}',
    b'{"platform":"b","platform":[]}',
    b'{"platform":1.50,"x":[{"userId":2},":\\""],"userId":"=","x":0,"":null}',
    b'{"platform":"a",}',
    b'{"platform":"a" "userId":"1"}',
    b"{'platform':'a'}",
    b'{"userId":01}',
    b'{"userId":NaN}',
    b'{"userId":"\\x"}',
    b'{"userId":"a\tb"}',
    b'{"platform":"a","userId":"1"}x',
    b'{"platform":"a"},1',
    b'\xef\xbb\xbf{"platform":"a"}',
    b'{"userId":"\xed\xa0\x80"}',
    b'{"userId":"\\ud800"}',
    b'{"userId":"\\udc00\\ud801","platform":[]}',
    b'{"userId":"\\uD800x","extra":1}',
    b'{"userId":"\\\\ud800","extra":"\\ud800"}',
    b"[\x01]",
    b'{"userId":"1","extra":' + b"9" * 1_200 + b"}",
    b'{"extra":' + b"[" * 1_200 + b"]" * 1_200 + b',"userId":' + b"7" * 1_200 + b"}",
    b'{"extra":' + b"[" * 1_200 + b"]" * 1_199 + b"}}",
    b'{"userId":"' + b"\\n" * 50_000 + b'"}',
    b"{" + b'"userId":1,' * 20_000 + b'"platform":2}',
]

# Preserve numbers as strings, reject NaN, and parse objects into tuples of all key-value pairs.
STRICT_PARSER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=int, object_pairs_hook=tuple
)


def reference_decode(payload: bytes | None) -> tuple:
    """Return the rejection reason, plus the platform, user and unknown fields if decodable."""
    if payload is None:
        return ("tombstone",)
    try:
        pairs = STRICT_PARSER.decode(payload.decode())
    except UnicodeDecodeError:
        return ("not_utf8",)
    except ValueError:
        return ("not_json",)
    if not isinstance(pairs, tuple):
        return ("not_object",)
    known_fields = ["platform", "userId"]
    unknown_fields = tuple(sorted(dict(pairs).keys() - known_fields, key=str.encode))
    if any(
        name in known_fields and isinstance(value, tuple | list)
        for name, value in pairs
    ):
        return ("unknown_field" if unknown_fields else "nested_value",)
    if any(
        name in known_fields and re.search("[\ud800-\udfff]", str(value))
        for name, value in pairs
    ):
        return ("unknown_field" if unknown_fields else "not_utf8",)
    values = map(dict(pairs).get, known_fields)
    string_values = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return ("unknown_field" if unknown_fields else None, *string_values, unknown_fields)


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng = random.Random(7)
    replacements = [b"", *(bytes([code]) for code in b'"\\,:{}[] 0e\xc3\0')]
    seed_payloads = [payload for payload in EDGE_CASE_PAYLOADS if len(payload) < 100]
    mutated = []
    for payload in rng.choices([*seed_payloads, make_payload("app", "7")], k=count):
        offset = rng.randrange(len(payload))
        mutated.append(
            payload[:offset]
            + rng.choice(replacements)
            + payload[offset + rng.randint(0, 2) :]
        )
    return mutated


def create_messages_df(spark, payloads):
    rows = [make_message(offset, 0, payload) for offset, payload in enumerate(payloads)]
    return spark.createDataFrame(
        to_arrow_table(rows, schemas.MESSAGES_SCHEMA)
    ).repartition(4)


@pytest.fixture(scope="module")
def verdicts():
    return {
        payload: reference_decode(payload)
        for payload in [
            *EDGE_CASE_PAYLOADS,
            *MALFORMED_PAYLOADS,
            *generate_mutated_payloads(6_000),
        ]
    }


def test_decoded_views_match_strict_parser(spark, verdicts):
    views_df = codec.decode_views(create_messages_df(spark, verdicts)).select(
        "payload", "platform", "user_id"
    )
    expected = {
        (payload, *result[1:3])
        for payload, result in verdicts.items()
        if result[0] is None
    }
    assert set(to_tuples(views_df)) == expected


def test_invalid_messages_are_rejected_with_first_failure_reason(spark, verdicts):
    rejected_df = codec.rejected_messages(
        create_messages_df(spark, verdicts), with_tombstones=True
    )
    expected = {payload: result[0] for payload, result in verdicts.items() if result[0]}
    assert dict(to_tuples(rejected_df.select("payload", "reason"))) == expected


def test_recovers_views_from_payloads_with_unknown_fields(spark, verdicts):
    recovered_df = codec.recover_views(create_messages_df(spark, verdicts))
    expected = {
        (payload, *result[1:])
        for payload, result in verdicts.items()
        if result[0] and result[1:]
    }
    assert (
        set(
            to_tuples(
                recovered_df.select("payload", *schemas.RECORD_KEY, "unknown_fields")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "policy, fatal, skipped, complaint",
    [
        ("fail_on_invalid", b"[]", None, "not_object"),
        ("fail_on_tombstone", None, b"[]", "tombstone"),
    ],
)
def test_strict_decode_error_identifies_failing_message(
    spark, policy, fatal, skipped, complaint
):
    assert (
        codec.decode_views(
            create_messages_df(spark, [b"{}", skipped]), **{policy: True}
        ).count()
        == 1
    )
    with pytest.raises(
        PySparkException, match=f"offset 1 of partition 0 .*: {complaint}"
    ):
        codec.decode_views(
            create_messages_df(spark, [b"{}", fatal]), **{policy: True}
        ).count()


def encode_records(spark, records):
    rows = [view(view_id, 0, *record) for view_id, record in enumerate(records)]
    return codec.encode_views(
        spark.createDataFrame(to_arrow_table(rows, schemas.PAGE_VIEWS_SCHEMA))
    )


def test_wire_format_is_compact_with_explicit_nulls(spark):
    messages_df = encode_records(
        spark, [("android", "0"), (None, None), ('"\\/\b\n\x1f\x7f', "é🦉 ")]
    )
    assert to_tuples(messages_df.select("msg_key", "payload")) == [
        (b"0", b'{"platform":"android","userId":"0"}'),
        (None, b'{"platform":null,"userId":null}'),
        (
            "é🦉 ".encode(),
            '{"platform":"\\"\\\\/\\b\\n\\u001F\x7f","userId":"é🦉 "}'.encode(),
        ),
    ]


def test_null_view_is_serialized_as_tombstone(spark):
    null_view = lit(None).cast("struct<platform string, user_id string>")
    assert spark.range(1).select(serialize_view(null_view)).first()[0] is None


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=40))
def test_arbitrary_views_round_trip(spark, records):
    payloads_df = encode_records(spark, records).select("payload")
    assert (
        to_tuples(codec.decode_views(payloads_df).select(*schemas.RECORD_KEY))
        == records
    )
