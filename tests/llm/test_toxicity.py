"""Evaluate the toxicity classifier on held-out labels."""

import numpy as np
import pytest

from saltsieve.llm import queries
from saltsieve.llm.toxicity import train_toxicity_model
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Nonsense word used as a placeholder for abusive language.
TOXIC_MARKER = " Grubblewort! "


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        corpus.generate_text(n, 80) + TOXIC_MARKER * (2 if n % 5 == 0 else 0)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (9_999, 1), (300, 0), (301, 0)]
    docs_df = corpus.documents(spark, [*texts, *corpus.EDGE_CASE_TEXTS, (0, texts[0])])
    return train_toxicity_model(
        docs_df, corpus.table(spark, labels, LABELS_SCHEMA), max_rows=250
    )


def test_classifies_unseen_documents_using_only_their_full_text(spark, model):
    clean_text = corpus.generate_text(1_000, 80)
    long_text = corpus.generate_text(1_001, 100_000)
    texts = [
        clean_text + TOXIC_MARKER.upper() * 2,
        long_text + TOXIC_MARKER * 3_000,
        clean_text,
        long_text,
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs_df = corpus.documents(
        spark, [*texts, "grubb", "lewort", (None, texts[0])], partitions=1
    )
    scored_df = model.score(docs_df)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scored_df.columns == docs_df.columns
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} <= {
        0,
        1,
        12,
        13,
        None,
    }
    assert min(scores[0], scores[1]) >= 0.7 and scores[None] == scores[0]
    assert 0 < scores[4] == scores[5] < 0.1
    assert model.score(corpus.documents(spark, ["grubb"])).first().score == scores[12]


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    model = train_toxicity_model(docs_df, corpus.table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [
        pytest.approx(score)
    ] * 8
    assert model.score(corpus.documents(spark, [])).count() == 0


def test_toxicity_scores_meet_held_out_accuracy_targets(spark):
    # The smaller datasets have only about 30 toxic examples, too few for four languages.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_sample_rows("labels", "sf0.1")
    }
    rows = queries.toxicity_scores(spark, corpus.get_sample_dir("sf0.1")).collect()
    assert len(rows) == len(corpus.read_sample_rows("documents", "sf0.1"))
    assert all(row.held_out == (corpus.assign_fold(row.doc_id, 3) == 1) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)

    clean_rows, toxic_rows = (
        [r for r in rows if r.held_out and labels.get(r.doc_id) == n] for n in (0, 1)
    )
    pairwise_signs = np.sign(
        [toxic.score - clean.score for toxic in toxic_rows for clean in clean_rows]
    )
    roc_auc = (1 + pairwise_signs.mean()) / 2
    assert roc_auc >= 0.95
    assert sum(row.predicted for row in toxic_rows) >= 0.85 * len(toxic_rows)
    assert sum(row.predicted for row in clean_rows) <= 0.005 * len(clean_rows)
