"""Test that packed sequences contain every input token exactly once, with little padding."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saltsieve.llm.packing import first_fit, pack_documents
from saltsieve.llm.queries import PACKING_TOKENIZER, packed_pieces
from saltsieve.llm.support.tokens import TextEncoder
from tests.llm import corpus


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(PACKING_TOKENIZER)


@given(st.lists(st.integers(1, 10)))
@settings(deadline=None, database=None)
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    remaining_capacity = [10] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                bin_id
                for bin_id, free in enumerate(remaining_capacity)
                if free >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 10) == expected


def test_edge_case_documents_round_trip_across_packing_groups(spark, encoder):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(0, 20_000),
        *(corpus.generate_text(n, n) for n in range(90)),
    ]
    rows = [*enumerate(texts), *[(3, texts[3])] * 200, (None, "no id")]
    packed_df = pack_documents(
        corpus.documents(spark, rows),
        encoder,
        sequence_length=100,
        pad_id=7,
        group_text_bytes=50_000,
    )
    piece_counts = Counter()
    groups_with_duplicates = set()
    for sequence_id, content, pieces in packed_df.collect():
        ids, offset = corpus.unpack_token_ids(content), 0
        for piece in pieces:
            assert piece.offset == offset
            offset += piece.length
            piece_counts[
                piece.doc_id, piece.start, piece.doc_tokens, *ids[piece.offset : offset]
            ] += 1
            if piece.doc_id == 3:
                groups_with_duplicates.add(sequence_id >> 32)
        assert offset <= 100 and ids[offset:] == [7] * (100 - offset) * (
            offset.bit_count() > 1
        )

    encoded_docs = [
        (doc_id, corpus.get_reference_token_ids(PACKING_TOKENIZER, text))
        for doc_id, text in rows
    ]
    assert piece_counts == Counter(
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 100)
    )
    assert len(groups_with_duplicates) > 3


def test_empty_input_produces_no_sequences(spark, encoder):
    assert pack_documents(corpus.documents(spark, []), encoder).count() == 0


def test_packed_pieces_covers_all_tokens_with_under_one_percent_padding(spark):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, corpus.get_sample_dir()).collect():
        by_document[piece.doc_id].append(piece[1:5])
        by_sequence[piece.sequence_id].extend(
            range(piece.offset, piece.offset + piece.length)
        )
    for row in corpus.read_sample_rows("documents"):
        ids = corpus.get_reference_token_ids(PACKING_TOKENIZER, row["text"])
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected = [
            (start, len(chunk), corpus.checksum(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
        assert sorted(by_document[row["doc_id"]]) == expected
    assert all(
        sorted(offsets) == list(range(4096))[: len(offsets)]
        for offsets in by_sequence.values()
    )
    assert sum(map(len, by_sequence.values())) > 0.99 * 4096 * len(by_sequence)
