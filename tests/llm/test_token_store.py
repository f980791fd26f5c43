"""Test the token store against in-memory lists of the same token IDs."""

from pathlib import Path

import numpy as np
import pytest

from saltsieve.llm.queries import STORE_TOKENIZER, stored_tokens
from saltsieve.llm.support import array_files
from saltsieve.llm.support.tokens import TextEncoder
from saltsieve.llm.token_store import write_token_store
from saltsieve.llm.wavelet import WaveletMatrix
from tests.llm import corpus


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(STORE_TOKENIZER)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 100_000])
@pytest.mark.parametrize("kinds", [1, 2, 256, 257, 300_000])
def test_wavelet_matrix_queries_match_plain_array(length, kinds):
    ids = np.random.default_rng(length).integers(5, 5 + kinds, length).astype(np.uint32)
    serialized = array_files.to_bytes(WaveletMatrix.of(ids).arrays, "zstd")
    matrix = WaveletMatrix(array_files.from_bytes(serialized))
    assert matrix.tokens().tolist() == ids.tolist()
    assert matrix.access(np.arange(length)[-600:]).tolist() == ids[-600:].tolist()
    for token in {0, *ids[:2], *ids[-1:]}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3) == np.count_nonzero(
            ids[length // 3 :] == token
        )


def test_edge_case_documents_are_stored_in_order_and_searchable(
    spark, encoder, tmp_path
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(0, 30_000),
        *(corpus.generate_text(n, n) for n in range(40)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "a"),
        (-(2**63), "b"),
        (-(2**63), "b"),
        *enumerate(texts),
    ]
    store = write_token_store(
        corpus.documents(spark, rows[::-1]), encoder, str(tmp_path)
    )

    all_ids, expected, eos_positions = [], [], []
    for doc_id, text in rows:
        ids = corpus.get_reference_token_ids(STORE_TOKENIZER, text)
        expected.append((doc_id, len(all_ids), len(ids), ids))
        eos_positions += [
            (len(all_ids) + i, doc_id, i) for i, token in enumerate(ids) if token == 2
        ]
        all_ids += ids
    stored_rows = store.documents().orderBy("start").collect()
    assert [
        (*row[:3], corpus.unpack_token_ids(row.ids)) for row in stored_rows
    ] == expected
    assert sorted(map(tuple, store.occurrences(2).collect())) == eos_positions
    assert (store.count(2), store.count(49_999)) == (len(eos_positions), 0)
    assert (
        sorted(store.tokens_between(3, 900).collect())
        == list(enumerate(all_ids))[3:900]
    )

    shards = list(Path(tmp_path, "shards").iterdir())
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.5 * len(all_ids)


def test_large_partition_is_written_as_multiple_shards(spark, encoder, tmp_path):
    text = corpus.generate_text(0, 200_000)
    docs_df = corpus.documents(spark, [(7, text)] * 9)
    store = write_token_store(docs_df, encoder, str(tmp_path), shard_tokens=2_500_000)
    assert 1 < store.manifest().count() < 4
    ids = corpus.get_reference_token_ids(STORE_TOKENIZER, text)
    stored_rows = store.documents().selectExpr("start", "crc32(ids)").collect()
    assert sorted(stored_rows) == [
        (n * len(ids), corpus.checksum(ids)) for n in range(9)
    ]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, encoder, tmp_path):
    store = write_token_store(corpus.documents(spark, []), encoder, str(tmp_path))
    assert (store.documents().count(), store.count(2)) == (0, 0)
    with pytest.raises(FileExistsError):
        write_token_store(corpus.documents(spark, ["a"]), encoder, str(tmp_path))


def test_stored_tokens_match_tokenizer_output(spark):
    expected, start = [], 0
    for row in sorted(
        corpus.read_sample_rows("documents"), key=lambda row: row["doc_id"]
    ):
        ids = corpus.get_reference_token_ids(STORE_TOKENIZER, row["text"])
        expected.append((row["doc_id"], start, len(ids), corpus.checksum(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, corpus.get_sample_dir()).collect()) == expected
