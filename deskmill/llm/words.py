"""Word tokenization, as Spark expressions and as vectorized operations on batches of texts within a task."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.llm.arrays import lengths_to_offsets, run_starts

# Matches runs of any characters except ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, lowercase ASCII letters and non-ASCII characters. Expects lowercased text.
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

Span = tuple[int, int]
SPANS_SCHEMA = "array<struct<start: long, stop: long>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_SHORT_SLICE_BYTES = 32


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice. Hashing is vectorized for short slices, eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = stops - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ^ lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_SLICE_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            ^ hashes[pending]
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` word hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = merged[-1][0], stop
    return merged


class TokenizedTexts:
    """A batch of tokenized texts with batch-wide word indices: text ``i`` covers ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: Sequence[bytes], pattern: str, lower: bool):
        self._texts = texts
        joined = b"\n".join([b"", *texts, b""])
        self._data = joined.lower() if lower else joined
        word_byte_table = bytes(
            bool(re.match(pattern, chr(byte))) for byte in range(256)
        )
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts, self._stops = self._edges[::2].copy(), self._edges[1::2]
        self._origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self._data, self._starts, self._stops)

    def to_arrow(self) -> pa.LargeBinaryArray:
        offsets = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def text_without(self, row: int, spans: Sequence[Span]) -> bytes:
        """Return a text with the given merged word spans and their trailing separators removed, otherwise unchanged."""
        text = self._texts[row]
        if not spans:
            return text
        word_offsets = np.append(
            self._starts[self.bounds[row] : self.bounds[row + 1]] - self._origins[row],
            len(text),
        )
        segments = list(pairwise([0, *word_offsets[np.ravel(spans)], len(text)]))
        return b"".join(text[start:stop] for start, stop in segments[::2])


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    tokenized = TokenizedTexts(texts, NON_WHITESPACE_PATTERN, lower=True)
    word_hashes = tokenized.hashes()
    window_hashes = hash_windows(word_hashes, shingle_size)
    for start, num_words in zip(tokenized.bounds.tolist(), tokenized.counts.tolist()):
        if num_words < shingle_size:
            yield hash_windows(
                word_hashes[start : start + num_words], max(num_words, 1)
            )
        else:
            shingles = np.sort(
                window_hashes[start : start + num_words - shingle_size + 1]
            )
            yield shingles[run_starts(shingles)]
