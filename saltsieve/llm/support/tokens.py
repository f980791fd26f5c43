"""Batch tokenization with a per-worker word cache.

Most words in a corpus are repeats, and a BPE tokenizer never merges across word boundaries. Texts
are therefore split into words, and only words missing from the worker's cache are tokenized. This
produces the same ids as encoding each text whole, at a fraction of the cost.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from saltsieve.llm.support.arrays import lengths_to_offsets

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

END_ID = 2

# Encoding uses about twice as much memory per byte of text as other operations.
ENCODING_SLICE_BYTES = 2 << 20

_REMEMBERED_BYTES = 16 << 20

# Latin letters with an optional leading space, which a tokenizer passes to its model unsplit.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))

# Covers every kind of split point in every context. If encoding this word by word gives different
# ids than encoding it whole, word splitting is disabled for that tokenizer.
_PROBE_TEXT = (
    "It's one, two.\nThree!  four?\n\n five: 6;7 \t é.\nü ...and\nso <|endoftext|> on. "
    f"YouTube iPhone {_PLAIN_LETTERS} "
)


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _byte_class(b".,!?;:")
_VISIBLE_ASCII = _byte_class(bytes(range(0x21, 0x7F)))
# Leading bytes of UTF-8 characters that may be treated as whitespace or control characters.
_MAYBE_WHITESPACE = _byte_class(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3\xef")


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text with a ``tokenizers`` tokenizer and appends an end-of-document id.

    The tokenizer adds no special tokens. A special token's string inside a text is encoded as that
    token (the library default), unless ``special_strings_as_text`` is set.
    """

    definition: str = field(repr=False)
    end_id: int = END_ID
    special_strings_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, **options
    ) -> "TextEncoder":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The file's contents are sent to the executors, so they do not need access to the folder.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), **options)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the count per text."""
        ids, end_offsets = _get_caching_tokenizer(
            self.definition, self.special_strings_as_text
        ).encode(texts)
        return (
            np.insert(ids, end_offsets, self.end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )


def to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into sequences of the given lengths and pack each as one binary value."""
    offsets = lengths_to_offsets(lengths) * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class _CachingTokenizer:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_translation_table(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = _encode_to_id_lists(self._word_ids, self._words)

        probe = pa.array([_PROBE_TEXT])
        full_text_ids = _encode_to_id_lists(self._text_ids, probe).flatten()
        per_word_ids = _encode_to_id_lists(
            self._word_ids, _pretokenize(probe)[0]
        ).flatten()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._may_cut = full_text_ids.equals(per_word_ids) and all(
            map(_is_never_split, added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        if self._may_cut:
            words, text_ends = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            id_lists = _encode_to_id_lists(self._text_ids, texts)
            text_ends = np.arange(1, len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_ends]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, _encode_to_id_lists(self._word_ids, new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word. Plain words bypass preprocessing, which costs more than the BPE merges."""
        if not _PLAIN_WORD.fullmatch(word):
            return self._text_ids(word)
        return [
            token.id for token in self._model.tokenize(word.translate(self._spelling))
        ]


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its form after normalization and pre-tokenization."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    letter_map = {letter: preprocess(letter) for letter in _PLAIN_LETTERS}
    return str.maketrans(
        {**letter_map, " ": preprocess(" a").removesuffix(letter_map["a"])}
    )


def _is_never_split(added_token: str) -> bool:
    """Return whether an added token's string reaches the tokenizer unsplit in any context."""
    return not (
        _PLAIN_WORD.fullmatch(added_token) or re.search(r"[\s.,!?;:]", added_token)
    )


def _encode_to_id_lists(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.Array:
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids += encode(text)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids, ID_TYPE))


@lru_cache(maxsize=1)
def _get_caching_tokenizer(
    definition: str, special_strings_as_text: bool
) -> _CachingTokenizer:
    """Return this worker process's caching tokenizer, which is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_strings_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _CachingTokenizer(tokenizer)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the words and the cumulative word count after each text.

    Splits occur before the last space preceding a word, between a letter and punctuation, and after
    a single newline.
    """
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    data_buffer = texts.buffers()[2]
    data = np.frombuffer(data_buffer, np.uint8)[: end_offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[0] = is_boundary[end_offsets] = True

    candidates = np.flatnonzero(data[1:-1] < ord("@")) + 1
    previous = data[candidates - 1]
    current = data[candidates]
    word_follows = ~(
        _MAYBE_WHITESPACE[data[candidates + 1]] | is_boundary[candidates + 1]
    )
    is_boundary[candidates] |= (current == ord(" ")) & word_follows | _PUNCTUATION[
        current
    ] & _LETTER[previous]
    is_boundary[
        candidates[(current == ord("\n")) & _VISIBLE_ASCII[previous] & word_follows] + 1
    ] = True

    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, end_offsets)
