"""Test text statistics against a Python reference, and the rule cascade's order and results."""

import re
from collections import Counter

from pyspark.sql.functions import array, isnull, length, lit

from saltsieve.llm import quality, queries
from saltsieve.llm.quality import Rule
from saltsieve.llm.text_measures import text_statistics
from tests.llm import corpus

GOOD_TEXT = corpus.generate_text(1, 200)

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": f" {corpus.generate_text(1, 49)}",
    "repeated_phrases": "buy this now " * 30,
    "symbols": GOOD_TEXT.replace(" ", "### "),
    "capitals": GOOD_TEXT.upper(),
    "digits": " ".join(map(str, range(1_000, 1_100))),
    "repeated_lines": "".join(
        f"home\nmenu\n{corpus.make_word(n)}\n" for n in range(40)
    ),
    "bullet_list": "".join(f"- {line}\n" for line in GOOD_TEXT.splitlines()),
    "teasers": GOOD_TEXT.replace("\n", "...\n"),
    "odd_word_length": " ".join(word * 5 for word in GOOD_TEXT.split()),
}


def statistics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_text_statistics_match_python_reference(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "x\n \n \nx\r\nx\nX",
    ]
    texts += [corpus.generate_text(0, 60_000, vocabulary=50), "same " * 60_000]
    stats_df = corpus.documents(spark, texts).select("doc_id", text_statistics("text"))
    assert dict(stats_df.collect()) == dict(enumerate(map(statistics, texts)))


def test_each_rule_rejects_violating_text_and_accepts_prose(spark):
    assert LOW_QUALITY_TEXTS.keys() == {rule.name for rule in quality.RULES}
    cases = (
        (rule, text)
        for rule in quality.RULES
        for text in (LOW_QUALITY_TEXTS[rule.name], GOOD_TEXT)
    )
    rejection_flags = [rule.rejects(lit(text)) for rule, text in cases]
    assert spark.range(1).select(array(rejection_flags)).first()[0] == [
        True,
        False,
    ] * len(LOW_QUALITY_TEXTS)


def test_filter_keeps_valid_rows_and_preserves_columns_and_duplicates(spark):
    valid_rows = [
        (100, GOOD_TEXT),
        (100, GOOD_TEXT),
        (None, f" {corpus.generate_text(1, 50)}"),
    ]
    docs_df = corpus.documents(
        spark, [*corpus.EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), *valid_rows]
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(valid_rows)
    assert quality.filter_by_quality(corpus.documents(spark, [])).count() == 0


def test_rules_are_ordered_by_rejection_rate_per_cost_on_remaining_rows():
    costs = {"dear": 10, "echo": 1.5, "cheap": 1, "idle": 0.5}
    outcomes = {
        frozenset({"cheap", "echo"}): 20,
        frozenset({"dear"}): 40,
        frozenset(): 40,
    }
    cascade = quality.order_rules(
        [Rule(name, isnull) for name in costs], costs, outcomes
    )
    steps = [(step.rule.name, step.selectivity) for step in cascade.steps]
    assert steps == [("cheap", 0.2), ("dear", 0.5), ("idle", 0), ("echo", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    docs_df = corpus.documents(spark, ["1", "2", "30"])
    numeric_only_rule = Rule("negative", lambda text: text.cast("int") < 0)
    cascade = quality.plan_cascade(
        docs_df, [numeric_only_rule, Rule("long", lambda t: length(t) > 1)]
    )
    result_df = corpus.documents(spark, ["not a number", "5"]).select(
        cascade.rejected_by("text")
    )
    assert result_df.collect() == [("long",), (None,)]


def test_quality_verdicts_match_python_reference_and_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, corpus.get_sample_dir())
    rows = {row.doc_id: row for row in verdicts_df.collect()}
    for document in corpus.read_sample_rows("documents"):
        row, stats = rows[document["doc_id"]], statistics(document["text"])
        assert row[1:6] == stats
        assert row.base_failed == (stats[0] < 50 or 2 * stats[4] > stats[0])
        assert not (row.base_failed and row.kept)
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]].kept)
        for label in corpus.read_sample_rows("labels")
        if not rows[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
