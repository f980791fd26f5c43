"""Test that chat examples round-trip to their exact turns. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from saltsieve.llm import chat, queries
from saltsieve.llm.tables import read_corpus_table
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<|\\>\n$1😀 %",
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|br|>",
    "<\\|",
]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, turns in sorted(conversations.items()):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest = hashlib.sha256(transcript.encode()).hexdigest()
        replies_digest = hashlib.sha256(replies.encode()).hexdigest()
        yield conv_id, len(turns), transcript_digest, len(replies), replies_digest


def test_examples_include_context_and_loss_mask_covers_only_the_reply(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "é <|x", "?", "Yes", ""])
    turns_df = corpus.table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    first, second = chat.expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né <\\|x<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        2,
        4,
    )
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["é <\\|x", "Yes"]
    assert second.is_last and not first.is_last


def test_long_conversation_is_expanded_across_partitions(spark):
    roles = ["user", "assistant"]
    rows = [(1, turn, roles[turn % 2], f"é <| {turn}") for turn in range(401)]
    rows += [
        (n, turn, roles[turn % 2], "short")
        for n in range(2, 30)
        for turn in range(n % 4)
    ]
    turns_df = corpus.table(spark, rows, TURNS_SCHEMA)
    split_df = chat.expand_replies(
        turns_df, keep_unanswered=True, chars_per_task=200_000
    )
    baseline_df = chat.expand_replies(turns_df, keep_unanswered=True)
    assert sorted(split_df.collect()) == sorted(baseline_df.collect())
    partition_counts = (
        split_df.filter("conv_id = 1").groupBy(spark_partition_id()).count().collect()
    )
    assert max(count for _, count in partition_counts) < 201 / 2


def test_round_trip_handles_injected_special_tokens_nulls_ties_and_duplicates(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_adversarial_text()]
            ),
            rng.choice(
                [None, generate_adversarial_text(), generate_adversarial_text()]
            ),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (100, 0, "user", "unanswered"),
        (101, 0, "assistant", "<\\|" * 300_000),
    ]
    actual = queries.chat_round_trip(corpus.table(spark, rows, TURNS_SCHEMA)).collect()
    assert sorted(row[:5] for row in actual) == list(compute_expected_digests(rows))


def test_empty_input_returns_no_examples(spark):
    assert chat.expand_replies(corpus.table(spark, [], TURNS_SCHEMA)).count() == 0


def test_round_trip_preserves_sample_conversations(spark):
    turns_df = read_corpus_table(spark, corpus.get_sample_dir(), "conversations")
    expected = compute_expected_digests(
        row.values() for row in corpus.read_sample_rows("conversations")
    )
    assert sorted(
        row[:5] for row in queries.chat_round_trip(turns_df).collect()
    ) == list(expected)
