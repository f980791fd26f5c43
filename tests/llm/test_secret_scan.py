"""Test secret scanning against a Python reference. All keys and passwords here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from saltsieve.llm import queries
from saltsieve.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpus

SECRET_KEY = "q8Zr2LmX0vTb7NwK4yHd9FcJ3sPa6GeU"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
]
SECRET_PATTERNS += [("hex", "[0-9a-f]+", 0, 16)]
FRAGMENTS = [
    *"=: \"'\n😀é",
    *"Token passwd API_KEY apikey ſecret toKen AKIA ABCDEFG12 deadbeef 0123 short".split(),
]
NON_SECRET_TEXTS = [
    "123e4567-e89b-42d3-a456-7f6c14b74d0e",
    "TheQuickBrownFoxJumpsOverTheLazyDog",
    "/usr/local/share/quickly-jumping/wizard_box/2024",
    f"sha256-{SECRET_KEY}",
    f"{SECRET_KEY}EXAMPLE",
]


def known_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def collect_secrets(spark, texts, **options):
    scanned_df = find_secrets(corpus.documents(spark, texts), SecretScanner(**options))
    return [
        list(map(tuple, row.secrets)) for row in scanned_df.orderBy("doc_id").collect()
    ]


def test_known_pattern_spans_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=length)) for length in [*range(300), 100_000]
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "token=token=abcde",
        "token=x:token=abcdefghijkl",
    ]
    assert collect_secrets(spark, texts, classes=()) == list(map(known_spans, texts))


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_entropy_matches_per_window_recomputation(spark, chars):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(chars.alphabet[-1 - 3 * n :], k=chars.window + n))
        for n in range(30)
    ]
    peaks_df = corpus.documents(spark, texts).select(
        "text", chars.peak_entropy(col("text"))
    )
    for text, peak in peaks_df.collect():
        windows = (
            text[end - chars.window : end] for end in range(chars.window, len(text) + 1)
        )
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_detects_random_strings_even_inside_low_entropy_text(spark):
    padded_key = "z" * 300 + SECRET_KEY + "z" * 300
    texts = [
        f"😀 {SECRET_KEY}.",
        padded_key,
        "9F3A07C1B5E8D2644AB90E7C",
        "JBSWY3DPEHPK7PXQ4NZT",
        "z1" * 40,
    ]
    assert entropy(padded_key) < 1
    spans = collect_secrets(spark, texts)
    assert spans[:2] == [[(2, 34, "random_mixed")], [(0, 632, "random_mixed")]]
    assert spans[2][0] == (0, 24, "random_hex")
    assert spans[3:] == [[(0, 20, "random_upper")], []]


def test_allow_list_suppresses_false_positives(spark):
    assert not any(collect_secrets(spark, NON_SECRET_TEXTS))
    assert all(collect_secrets(spark, NON_SECRET_TEXTS[1:], allow_list=()))


def test_random_key_detection_meets_recall_target(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(chars.alphabet, k=32)) for chars in CHARACTER_CLASSES * 100
    ]
    assert sum(map(bool, collect_secrets(spark, keys))) >= 0.97 * len(keys)


def test_redacts_large_random_blob_as_one_secret_and_keeps_low_entropy_blob(spark):
    blob = "".join(random.Random(4).choices(CHARACTER_CLASSES[-1].alphabet, k=500_000))
    docs_df = corpus.documents(
        spark, [f"data:image/png;base64,{blob} end", "Z" * 500_000]
    )
    redacted_rows = redact_secrets(docs_df).select("doc_id", "text").collect()
    assert sorted(redacted_rows) == [
        (0, "data:image/png;base64,[SECRET] end"),
        (1, "Z" * 500_000),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    text_with_secrets = f'é token = "{"ab12" * 10}" and\n{SECRET_KEY}'
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, text_with_secrets),
        (None, text_with_secrets),
        (20, SECRET_KEY),
    ]
    docs_df = corpus.documents(spark, rows)
    redacted_df = redact_secrets(docs_df)
    expected_redacted = [*[(None, 'é [SECRET]" and\n[SECRET]')] * 2, (20, "[SECRET]")]
    assert redacted_df.columns == docs_df.columns
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(
        rows[:-3] + expected_redacted
    )
    assert redact_secrets(corpus.documents(spark, [])).count() == 0


def test_redacts_every_secret_in_long_log(spark):
    rng = random.Random(3)
    lengths = [*range(600), *rng.choices(range(60), k=30_000)]
    gaps = [
        " " + "".join(rng.choices("é😀\ufeff\n\r x", k=length)) + " "
        for length in lengths
    ]
    texts = [gaps, ["", *gaps[:9], ""], ["é" * (512 - 20), ""]]
    docs_df = corpus.documents(spark, [("9f" * 10).join(parts) for parts in texts])
    redacted_rows = redact_secrets(docs_df).select("doc_id", "text").collect()
    assert [text for _, text in sorted(redacted_rows)] == [
        "[SECRET]".join(parts) for parts in texts
    ]


def test_secret_findings_reports_all_known_spans_without_flagging_prose(spark):
    findings_df = queries.secret_findings(spark, corpus.get_sample_dir())
    rows = {row.doc_id: row for row in findings_df.collect()}
    for document in corpus.read_sample_rows("documents"):
        row, spans = rows[document["doc_id"]], known_spans(document["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert list(row[1:4]) == [
            sum(span[2] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
