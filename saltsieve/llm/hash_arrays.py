"""A read-only table mapping 64-bit hashes to small integers, stored as files of sorted arrays.

Workers memory-map the files, so all tasks on a machine share one copy and touch only the pages
they need. The leading bits of a key select a directory bucket and are not stored. Value rows repeat
often, so they are dictionary-encoded and each key stores only a code (following Pauls and Klein,
"Faster and Smaller N-Gram Language Models", 2011).
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from saltsieve.llm.support import array_files
from saltsieve.llm.support.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    positions_by_label,
    row_hashes,
)

_KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored under ``uri``, with ``columns`` values per key.

    A *shard* is as much data as one task can count at once, and each file holds several shards.
    ``key_bits`` is the number of bits stored after the bucket prefix. With 32, a missing key gives
    a false positive about once in 500 million lookups; with 64, there are no false positives.
    """

    uri: str
    files: int
    shards_per_file: int
    columns: int
    key_bits: int = 32
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's shard id. A file's shards are consecutive, in ascending hash order."""
        hashes = hashes.view(np.uint64)
        shard_in_file = (hashes >> 32) * self.shards_per_file >> 32
        return hashes % self.files * self.shards_per_file + shard_in_file

    def write_file(
        self, file_id: int, shards: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Write a file's shards, each given as unique ascending hashes and their value matrix.

        Shards are consumed one at a time and kept in memory only in encoded form.
        """
        writer = self.file_writer(file_id)
        for hashes, values in shards:
            writer.add(hashes, values)
        writer.finish()

    def file_writer(self, file_id: int) -> "FileWriter":
        """Return an incremental writer; unlike ``write_file``, it allows work between shards."""
        return FileWriter(self._file(file_id), self.shards_per_file, self.key_bits)

    def value_counts(self, file_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of a file's distinct value rows and the number of keys with each."""
        arrays = array_files.read(self._file(file_id))
        codebook = arrays["book"].reshape(self.columns, -1).astype(np.int64)
        return codebook, np.unique(arrays["codes"], return_counts=True)[1]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value matrix for the given hashes, with zeros for missing hashes."""
        values = np.zeros((self.columns, len(hashes)), np.int64)
        for file_id, query_indices in positions_by_label(hashes % self.files):
            if file_id not in self._mapped:
                self._mapped[file_id] = array_files.read(self._file(file_id))
            arrays = self._mapped[file_id]
            matches, positions = self._search(
                arrays["directory"], arrays["keys"], hashes[query_indices]
            )
            codebook = arrays["book"].reshape(self.columns, -1)
            values[:, query_indices[matches]] = codebook.take(
                arrays["codes"][positions], axis=1
            )
        return values

    def _search(
        self, directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket; return the match indices in ``hashes`` and ``keys``."""
        buckets, query_keys = _split_hashes(
            hashes, (len(directory) - 1).bit_length() - 1, self.key_bits
        )
        positions = directory[buckets].astype(np.int64)
        ends = directory[buckets + 1].astype(np.int64)
        candidates = np.flatnonzero(positions < ends)
        positions = positions[candidates]
        last_positions = ends[candidates] - 1
        query_keys = query_keys[candidates]
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probes = np.minimum(positions + (1 << power), last_positions)
            positions += (probes - positions) * (keys[probes] <= query_keys)
        is_match = keys[positions] == query_keys
        return candidates[is_match], positions[is_match]

    def _file(self, file_id: int) -> str:
        return f"{self.uri}/{file_id}.arrow"


class FileWriter:
    """Incremental writer for one table file. Add its ``shards`` in ascending hash order."""

    def __init__(self, uri: str, shards: int, key_bits: int):
        self._uri = uri
        self._shards = shards
        self._key_bits = key_bits
        self._sizes = None
        self._keys = []
        self._codes = []
        self._books = []

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Add the next shard, given as unique ascending hashes and their value matrix."""
        if self._sizes is None:
            target_buckets = len(hashes) * self._shards // _KEYS_PER_BUCKET
            self._sizes = np.zeros(
                1 << max(target_buckets.bit_length() - 1, 1), np.int64
            )
        buckets, keys = _split_hashes(
            hashes, len(self._sizes).bit_length() - 1, self._key_bits
        )
        codebook, codes = _dictionary_encode(values)
        self._sizes += np.bincount(buckets, minlength=len(self._sizes))
        self._keys.append(keys)
        self._codes.append(codes)
        self._books.append(codebook)

    def finish(self) -> None:
        """Merge the per-shard codebooks into one and write the file."""
        codebook, merged_codes = _dictionary_encode(np.hstack(self._books))
        offsets = lengths_to_offsets(
            [shard_codebook.shape[1] for shard_codebook in self._books]
        )
        arrays = {
            "directory": downcast_unsigned(lengths_to_offsets(self._sizes)),
            "keys": np.concatenate(self._keys),
            "codes": np.concatenate(
                [
                    merged_codes[offset:][codes]
                    for offset, codes in zip(offsets, self._codes)
                ]
            ),
            "book": downcast_unsigned(codebook),
        }
        array_files.write(self._uri, arrays)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = (hashes << bucket_bits) >> (64 - key_bits)
    return (hashes >> (64 - bucket_bits)).view(np.int64), keys.astype(f"uint{key_bits}")


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a codebook of the distinct value rows and each input row's index into it."""
    _, unique_indices, codes = np.unique(
        row_hashes(values), return_index=True, return_inverse=True
    )
    return values[:, unique_indices], downcast_unsigned(codes)
