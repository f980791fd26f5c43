"""A wavelet matrix that stores the tokens of one shard (Claude and Navarro, 2012).

Each bit-plane holds one bit of every symbol, most significant first. Between planes the symbols are
stably sorted by the bit just stored, so *rank* maps a position to the next plane and *select* maps
it back.
"""

from functools import cached_property

import numpy as np

from saltsieve.llm.support.array_files import Arrays
from saltsieve.llm.support.arrays import downcast_unsigned

# A cumulative popcount is stored for every block of bits, at a space overhead of 1/16.
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64

# Planes are sorted in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class RankSelectBitVector:
    """A bit vector with constant-time rank and logarithmic-time select."""

    def __init__(self, packed: np.ndarray, ones_before: np.ndarray, length: int):
        self._packed = packed
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = ones_before.astype(np.int64)
        self._length = length
        self.zeros = length - int(ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self._packed, count=self._length, bitorder="little").view(
            bool
        )

    def bit_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to ``bit`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        words = self._blocks[block] & ((np.uint64(1) << n_bits) - np.uint64(1))
        ones = self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_starts = _BLOCK_BITS * np.arange(len(self._ones_before))
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, side="right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def follow(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions whose symbols have ``bit`` in this plane to positions in the next."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of token ids that supports access, count and locate queries without unpacking.

    Tokens are encoded by frequency rank. This minimizes the number of planes for the tokens in
    use and leaves the upper planes sparse, so they compress well.
    """

    def __init__(self, arrays: Arrays):
        self.arrays = arrays
        self._alphabet = arrays["alphabet"]
        self._depth = _get_bit_depth(self._alphabet)

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        frequency = np.bincount(token_ids)
        alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        id_to_symbol = np.zeros(len(frequency), np.int64)
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = downcast_unsigned(id_to_symbol).take(token_ids)
        depth = _get_bit_depth(alphabet)

        n_blocks = len(token_ids) // _BLOCK_BITS + 1
        planes = np.zeros((depth, n_blocks * _BLOCK_BITS // 8), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = (symbols & (1 << shift)) != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            symbols = _stable_partition_by_bit(symbols, bits)
        popcounts = (
            np.bitwise_count(planes.view("<u8"))
            .reshape(depth, n_blocks, -1)
            .sum(axis=2)
        )
        return cls(
            {
                "length": np.array([len(token_ids)]),
                "alphabet": alphabet.astype(np.uint32),
                "planes": planes,
                "ones_before": np.pad(
                    popcounts.cumsum(axis=1), [(0, 0), (1, 0)]
                ).astype(np.uint32),
            }
        )

    def __len__(self) -> int:
        return int(self.arrays["length"][0])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bit = plane.bit_at(positions)
            symbols = 2 * symbols + bit
            positions = plane.follow(bit, positions)
        return self._alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        return len(self._final_range(token, start, len(self) if stop is None else stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        final_range = self._final_range(token, 0, len(self))
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by undoing the sorts from the last plane to the first."""
        symbols = np.zeros(len(self), np.min_scalar_type((1 << self._depth) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            symbols[plane.zeros :] |= 1 << shift
            symbols = _merge_by_bit(
                symbols[: plane.zeros], symbols[plane.zeros :], plane.bits()
            )
        return self._alphabet.take(symbols)

    @cached_property
    def _planes(self) -> list[RankSelectBitVector]:
        rows = (
            self.arrays[name].reshape(self._depth, -1)
            for name in ("planes", "ones_before")
        )
        return [
            RankSelectBitVector(packed, ones, len(self)) for packed, ones in zip(*rows)
        ]

    def _path(self, token: int) -> list[tuple[RankSelectBitVector, int]]:
        """Return the token's (plane, bit) pairs, or an empty list if the token does not occur."""
        return [
            (plane, symbol >> shift & 1)
            for symbol in np.flatnonzero(self._alphabet == token).tolist()
            for plane, shift in zip(self._planes, reversed(range(self._depth)))
        ]

    def _final_range(self, token: int, start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to their range after the last sort."""
        path = self._path(token)
        bounds = np.array([start, stop])
        for plane, bit in path:
            bounds = plane.follow(bit, bounds)
        return range(*bounds) if path else range(0)


def _get_bit_depth(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


def _stable_partition_by_bit(symbols: np.ndarray, bits: np.ndarray) -> np.ndarray:
    chunks = [
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, len(bits) + 1, _CHUNK_SIZE)
    ]
    masks = (~bits, bits)
    return np.concatenate(
        [symbols[chunk].compress(mask[chunk]) for mask in masks for chunk in chunks]
    )


def _merge_by_bit(
    zero_symbols: np.ndarray, one_symbols: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    symbols = np.empty(len(bits), zero_symbols.dtype)
    for source, mask in ((zero_symbols, ~bits), (one_symbols, bits)):
        for start in range(0, len(bits), _CHUNK_SIZE):
            indices = np.flatnonzero(mask[start : start + _CHUNK_SIZE])
            symbols[start:][indices], source = (
                source[: len(indices)],
                source[len(indices) :],
            )
    return symbols
