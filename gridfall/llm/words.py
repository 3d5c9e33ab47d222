"""Vectorised tokenisation, word hashing and shingling for batches of texts.

A word is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_SPAN = 48


@dataclass(frozen=True)
class Lists:
    """A ragged array with flat storage: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Lists":
        """Build from values and their row indices, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def of_parts(cls, arrays: list[np.ndarray]) -> "Lists":
        values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
        return cls(values, sizes_to_offsets([len(array) for array in arrays]))

    @classmethod
    def of_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Lists":
        sizes = pc.list_value_length(list_array).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def parts(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def tallied(self) -> tuple["Lists", np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts in that row."""
        sorted_lists = Lists(self.values.copy(), self.offsets)
        for row in sorted_lists.parts():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_lists.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> "Lists":
        return self.tallied()[0]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in `data`. Text i starts at byte `bounds[i]`, word `offsets[i]`."""

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> Lists:
        """Return the hash of each ASCII-lowercased word, grouped by text."""
        return Lists(
            hash_spans(self.data.lower(), self.starts, self.ends), self.offsets
        )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join texts, which must be non-null, as newline-terminated UTF-8; return bytes and offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), sizes_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = concat_utf8(texts)
    codes = np.frombuffer(data, np.uint8)
    return Words(
        data, text_offsets, *runs((codes != 32) & ((codes < 9) | (codes > 13)))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(values.dtype)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix64(left * _HASH_MULTIPLIER.view(np.int64) + right)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorised over 8-byte blocks for short spans."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    first_blocks = blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.view(np.uint64) * _HASH_MULTIPLIER ^ first_blocks)
    active_indices = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[active_indices] - offset
        block = (
            blocks[starts[active_indices] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active_indices] = mix64(hashes[active_indices] ^ block)
        active_indices = active_indices[remaining > 8]
    long_indices = np.flatnonzero(lengths > _LONG_SPAN)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Lists:
    """Return each text's distinct `width`-word shingles as ascending hashes in [0, 2**63).

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(texts).hashes()
    # Zero-pad each text to complete short shingles and keep them from spanning into the next text.
    positions = np.arange(len(words.values)) + words.rows * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.int64)
    padded[positions] = words.values
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = combine_hashes(hashes, padded[step : step - width])

    shingle_counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    offsets = sizes_to_offsets(shingle_counts)
    shifts = words.offsets[:-1] + np.arange(len(words)) * width - offsets[:-1]
    shingle_starts = np.arange(offsets[-1]) + np.repeat(shifts, shingle_counts)
    return Lists(hashes[shingle_starts] & np.iinfo(np.int64).max, offsets).distinct()
