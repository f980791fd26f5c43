"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from saltsieve.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from saltsieve.llm.support import tokens
from saltsieve.llm.support.tokens import TextEncoder
from tests.llm import corpus

FRAGMENTS = [
    *"aZé .,!\n\n  \t\r1'sİΣ😀\x85\xa0\u0301\u2003\u3000\x1c\x00",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    encoder = TextEncoder.from_file(name)

    @given(st.lists(TEXTS, min_size=1, max_size=6))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode(pa.array(["left out ", *texts])[1:])
        expected = [corpus.get_reference_token_ids(name, text) for text in texts]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


def test_falls_back_to_full_text_when_splitting_would_change_token_ids():
    tokenizer = Tokenizer.from_str(TextEncoder.from_file(STORE_TOKENIZER).definition)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array(["one,two.\nthree"]))
    assert ids.tolist() == [*tokenizer.encode("one,two.\nthree").ids, 2]


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = TextEncoder.from_file(
        STORE_TOKENIZER, special_strings_as_text=True, end_id=50_256
    )
    ids, _ = encoder.encode(pa.array(["<|endoftext|>"]))
    assert ids.tolist().index(50_256) == len(ids) - 1 > 1
