"""Test the language model against an in-memory modified Kneser-Ney reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from saltsieve.llm import language_model, ngram_counts, queries
from saltsieve.llm.hash_arrays import ShardedHashTable
from saltsieve.llm.language_model import LanguageModel
from saltsieve.llm.ngram_counts import train_language_model
from saltsieve.llm.support.arrays import row_hashes
from tests.llm import corpus

START, END = object(), object()


def tokenize(text):
    return [*corpus.split_words(text, lower=True), END]


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + tokenize(text)
    return zip(*(tokens[offset:] for offset in range(order)))


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.plain = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: next_counts.total()
            for context, next_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(n, 3)]
                for n in next_counts.values()
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.plain) + 1)
        lower_order_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def check(self, rows, texts):
        smoothed_total = self.plain.total() + 0.5 * (len(self.plain) + 1)
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        for row in rows:
            tokens, ngrams = tokenize(texts[row.doc_id]), extract_ngrams(
                texts[row.doc_id], self.order
            )
            unigram_score = sum(
                math.log10((self.plain[token] + 0.5) / smoothed_total)
                for token in tokens
            )
            assert row.n_tokens == len(tokens)
            assert row.n_known == sum(token in self.plain for token in tokens)
            assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
            assert row.score == pytest.approx(
                sum(math.log10(self.chance(g)) for g in ngrams)
            )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_many_shards(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "core_count", lambda spark: 1)
    train_texts = [corpus.generate_text(n, 300, vocabulary=60) for n in range(30)]
    train_texts += [*corpus.EDGE_CASE_TEXTS, "again " * 50_000, train_texts[0]]
    eval_texts = [*train_texts, corpus.generate_text(99, 500, vocabulary=90)]
    model = train_language_model(
        corpus.documents(spark, train_texts),
        str(tmp_path),
        order=order,
        shard_text_bytes=20_000,
    )
    assert model.files > 5 and model.shards_per_file > 2
    assert LanguageModel.load(spark, str(tmp_path)) == model
    rows = model.score(corpus.documents(spark, eval_texts)).collect()
    ReferenceLanguageModel(train_texts, order).check(rows, dict(enumerate(eval_texts)))


def test_shards_are_shuffled_by_file_and_yielded_incrementally(tmp_path):
    model = LanguageModel(
        tmp_path.as_uri(), "arrays", order=2, files=80, shards_per_file=16
    )
    token_ids = np.arange(2, 100_002).reshape(2, -1)
    hashes = row_hashes(token_ids)
    shards = model.grams(2).shard_of(hashes)
    batch = ngram_counts._ngram_shuffle(model, 2).deal(
        [*token_ids, np.full(len(hashes), 7)], shards
    )
    assert batch["shard"].to_pylist() == list(range(0, 80 * 16, 16))

    file_batch = batch.slice(0, 1).append_column("file", pa.array([0]))
    output_batches = ngram_counts._write_ngrams(iter([file_batch]), model, 2)
    assert len(next(output_batches)) and not list(tmp_path.iterdir())
    assert len(list(output_batches)) == 2 * 16 - 1
    assert (model.grams(2).look_up(hashes[shards < 16]) == 7).all()


def test_fetched_models_with_same_directory_name_do_not_collide(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "_is_mounted", lambda uri: False)
    for seed in range(2):
        texts = [corpus.generate_text(seed, 400, vocabulary=30)]
        docs_df = corpus.documents(spark, texts)
        model = train_language_model(
            docs_df, str(tmp_path / str(seed) / "model"), order=2
        )
        ReferenceLanguageModel(texts, 2).check(
            model.score(docs_df).collect(), dict(enumerate(texts))
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [corpus.generate_text(n, 200, vocabulary=25) for n in range(20)], 3
    )
    for context in [(START, START), ("lo", "mi"), ("never", "mi"), ("never", "seen")]:
        vocabulary = [*model.plain, "unknown"]
        assert sum(
            model.chance((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_query_trains_only_on_training_folds(spark):
    texts = {row["doc_id"]: row["text"] for row in corpus.read_sample_rows("documents")}
    reference = ReferenceLanguageModel(
        [text for n, text in texts.items() if corpus.assign_fold(n, 5) != 1], 3
    )
    rows = queries.language_model_scores(spark, corpus.get_sample_dir()).collect()
    reference.check(rows, texts)
    assert all(row.held_out == (corpus.assign_fold(row.doc_id, 5) == 1) for row in rows)
    assert {row.train_tokens for row in rows} == {reference.plain.total()}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    empty_df = corpus.documents(spark, [])
    model = train_language_model(empty_df, str(tmp_path))
    assert model.score(empty_df).count() == 0
    scored = model.score(corpus.documents(spark, [(None, "some words")])).collect()
    assert [tuple(row) for row in scored] == [(None, 3, 0, 0.0, 0.0, 1.0)]
    with pytest.raises(FileExistsError):
        train_language_model(empty_df, str(tmp_path))


@pytest.mark.parametrize("count", [0, 1, 20, 5_000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(tmp_path, count):
    rng = np.random.default_rng(count)
    hashes, missing_hashes = np.sort(rng.integers(0, 2**64, (2, count), np.uint64))
    values = rng.integers(1, [[4], [2**40]], (2, count))
    table = ShardedHashTable(tmp_path.as_uri(), files=3, shards_per_file=2, columns=2)
    for file_index in range(3):
        shard_masks = (
            table.shard_of(hashes) == shard
            for shard in (2 * file_index, 2 * file_index + 1)
        )
        table.write_file(
            file_index, ((hashes[mask], values[:, mask]) for mask in shard_masks)
        )
    assert (table.look_up(hashes) == values).all()
    assert not table.look_up(np.append(missing_hashes, np.uint64(7))).any()
