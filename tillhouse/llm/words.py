"""Vectorized tokenization and hashing of text batches within a task, avoiding a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which byte values count as word characters.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        acc = self._read(self.starts, lengths) + lengths.astype(np.uint64) * _GOLDEN
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = mix64(
            self._read(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        )
        acc[long_indices] += segment_sums(
            mix64(chunk_hashes + chunk_offsets.astype(np.uint64)), offsets(extra_chunks)
        )
        return mix64(acc)

    def beginnings(self, size: int) -> np.ndarray:
        """Hash the prefix of each word, using up to ``size`` bytes (at most eight)."""
        return mix64(self._read(self.starts, np.minimum(self.ends - self.starts, size)))

    def endings(self, size: int) -> np.ndarray:
        """Hash the suffix of each word, using up to ``size`` bytes (at most eight)."""
        lengths = np.minimum(self.ends - self.starts, size)
        return mix64(self._read(self.ends - lengths, lengths))

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return cut(self.data, byte_offsets).take(
            2 * np.arange(len(self.starts))[selection]
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(
    texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE, lower: bool = False
) -> Words:
    """Tokenize texts into runs of the bytes marked in ``word_byte_table``.

    ``lower`` lowercases ASCII letters only. Null texts produce no words.
    """
    data, text_offsets = flatten(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    data = (data.lower() if lower else data) + b" " * 8
    transitions = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
    )
    starts = transitions[::2].copy()
    ends = transitions[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    byte_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(texts.buffers()[2])[byte_offsets[0] : byte_offsets[-1]]),
        byte_offsets - byte_offsets[0],
    )


def cut(data: bytes, byte_offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into an Arrow string array, without copying the bytes."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(byte_offsets) - 1, buffers)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of length ``size`` starting at each position, zero-padding past the end."""
    padded = np.append(hashes, np.zeros(size, np.uint64))
    acc = hashes.copy()
    for shift in range(1, size):
        acc *= _GOLDEN
        acc += padded[shift : shift + len(hashes)]
    return mix64(acc)


def sliding_window_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum over the window of ``size`` values starting at each position."""
    minima = values.copy()
    for shift in range(1, size):
        np.minimum(minima[:-shift], values[shift:], out=minima[:-shift])
    return minima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``bounds``. Empty segments sum to zero."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the given columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
