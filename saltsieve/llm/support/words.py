"""Split batches of texts into words and hash them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, concatenated in order.

    :param hashes: a 64-bit hash of each distinct word.
    :param codes: each word's index into ``hashes``.
    :param lengths: the number of words in each text.
    """

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the distinct words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    has_words = pc.not_equal(trimmed, "")
    word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
    lengths = np.zeros(len(texts), np.int64)
    lengths[has_words.to_numpy(zero_copy_only=False)] = (
        word_lists.value_lengths().to_numpy()
    )

    dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return Words(hashes, dict_encoded.indices.to_numpy(), lengths)
