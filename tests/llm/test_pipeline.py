"""Test the pipeline end to end on a small corpus with one case per stage. The secret is fake."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from saltsieve.llm import chat, queries
from saltsieve.llm.tables import read_corpus_table
from saltsieve.storage.scratch import materialize
from tests.llm import corpus

SECRET = "password = hunter2hunter2hunter2"


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: corpus.generate_text(n, 120) for n in range(40)} | {
        None: corpus.generate_text(99, 20_000)
    }
    injected_texts = {
        50: clean_texts[0],
        51: f"{clean_texts[1]} and more",
        52: corpus.generate_text(52, 90) + SECRET,
    }
    low_quality_texts = dict(enumerate([*corpus.EDGE_CASE_TEXTS, "spam " * 200], 60))
    sources = ["a", "b", None]
    rows = [
        (n, text, sources[(n or 0) % 3])
        for n, text in (clean_texts | injected_texts | low_quality_texts).items()
    ]
    docs_df = corpus.table(spark, [*rows, rows[5]], corpus.DOCUMENTS_SCHEMA).selectExpr(
        "*", "0L AS n_chars"
    )

    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert name == "packing" or docs_df.columns == columns
        stage_outputs[name] = docs_df.collect()

    def count_doc_ids(name):
        return Counter(row.doc_id for row in stage_outputs[name])

    assert count_doc_ids("quality_rules") == Counter([*clean_texts, *injected_texts, 5])
    assert (
        count_doc_ids("near_duplicates")
        == count_doc_ids("secret_scan")
        == Counter([*clean_texts, 52])
    )
    texts = {row.doc_id: row.text for row in stage_outputs["secret_scan"]}
    assert texts == clean_texts | {52: injected_texts[52].replace(SECRET, "[SECRET]")}
    assert all(row.n_chars == len(row.text) for row in stage_outputs["source_mixing"])
    assert set(count_doc_ids("source_mixing").values()) == {1, 2}

    packed_token_counts = Counter()
    for piece in (piece for row in stage_outputs["packing"] for piece in row.pieces):
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: copies
        * len(corpus.get_reference_token_ids(queries.PACKING_TOKENIZER, texts[doc_id]))
        for doc_id, copies in count_doc_ids("source_mixing").items()
    }


def test_empty_input_produces_no_sequences(spark, tmp_path):
    corpus.documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def make_filter_stage(condition):
        return lambda spark, docs_df, folder: docs_df.where(condition)

    def run_pipeline(first_condition, second_condition, scale="sf0.001"):
        stages = [
            ("first", make_filter_stage(first_condition)),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, corpus.get_sample_dir(scale), str(tmp_path)
        )

    failing_condition = "assert_true(doc_id < 0, 'interrupted') is null"
    with pytest.raises(Exception, match="interrupted"):
        run_pipeline("doc_id % 2 = 0", failing_condition)
    output_rows = run_pipeline(failing_condition, "doc_id % 3 = 0").collect()
    doc_ids = [row["doc_id"] for row in corpus.read_sample_rows("documents", "sf0.001")]
    assert sorted(row.doc_id for row in output_rows) == sorted(
        n for n in doc_ids if n % 6 == 0
    )
    with pytest.raises(FileExistsError):
        run_pipeline("true", "true", scale="sf0.01")


def formatted_chats(spark, folder):
    return chat.expand_replies(read_corpus_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(formatted_chats, 1), (queries.quality_verdicts, 0), (queries.secret_findings, 0)],
)
def test_column_operators_avoid_python_udfs_and_extra_shuffles(
    spark, capsys, query, shuffles
):
    query(spark, corpus.get_sample_dir()).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange ") == shuffles
