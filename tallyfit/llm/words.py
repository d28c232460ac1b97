"""Vectorized word tokenization, representing words as offsets into a shared byte buffer and as 64-bit hashes."""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyfit.functions.ragged import ArrowColumn, lengths_to_offsets, spans
from tallyfit.llm.kernels import make_text_udf

SPACE = ord(" ")

# Translation tables. Any byte mapped to a space acts as a word delimiter.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = WHITESPACE_TABLE.lower()
NO_PUNCTUATION_TABLE = bytes(
    SPACE if chr(byte) in string.punctuation else byte for byte in LOWER_CASE_TABLE
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(GOLDEN)
    mixed ^= mixed >> 30
    mixed *= np.uint64(MIX_FIRST)
    mixed ^= mixed >> 27
    mixed *= np.uint64(MIX_SECOND)
    mixed ^= mixed >> 31
    return mixed


def text_bytes(texts: ArrowColumn) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Null texts are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """A buffer of concatenated, space-padded texts and the offsets of their words.

    ``written`` and ``data`` hold the bytes before and after translation. ``text_starts`` and ``first_word`` have one
    entry per text, plus a trailing end offset.
    """

    written: bytes
    data: np.ndarray
    text_starts: np.ndarray
    first_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, translation: bytes = WHITESPACE_TABLE) -> "Words":
        """Split texts on runs of ASCII whitespace. Null texts have no words."""
        encoded = text_bytes(texts)
        raw_bytes = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(raw_bytes.translate(translation), dtype=np.uint8)
        in_word = data != SPACE
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = bounds[::2] + 1
        text_starts = (
            lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
            )
            + 1
        )
        return cls(
            raw_bytes,
            data,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            bounds[1::2] - bounds[::2],
        )

    @classmethod
    def whole(cls, texts: ArrowColumn) -> "Words":
        """Treat each text as a single word, including any whitespace."""
        words = cls.of(texts, bytes(range(256)))
        bounds = words.text_starts
        return replace(
            words,
            first_word=np.arange(len(bounds)),
            starts=bounds[:-1],
            lengths=np.diff(bounds) - 1,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sums = mix(self.prefixes(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * spans(np.ones_like(long_words), n_tail_blocks)
        tail_blocks = self._read(
            self.starts[word_idx] + offsets,
            np.minimum(self.lengths[word_idx] - offsets, 8),
        )
        np.add.at(sums, word_idx, mix(mix(tail_blocks) + offsets.view(np.uint64)))
        return mix(sums)

    def byte_ranges(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``written`` of each word range ``start .. stop - 1``."""
        return self.starts[start], self.starts[stop - 1] + self.lengths[stop - 1]

    def _read(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[n_bytes]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` values, in O(log n) passes."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix(hashes[:-step]) + hashes[step:]
        window_size += step
    return mix(hashes)


def distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the distinct count for each row of a flattened ragged array."""
    sorted_values = values.copy()
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_values[start:stop].sort()
    is_first = np.ones(len(sorted_values), dtype=bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_values[is_first], row_sums(is_first, counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row of a flattened ragged array. Empty rows sum to 0."""
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(counts)[:-1][counts > 0]
    )
    sums = np.zeros((len(counts), *values.shape[1:]), dtype=non_empty_sums.dtype)
    sums[counts > 0] = non_empty_sums
    return sums


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return make_text_udf(lambda texts: Words.of(texts).counts, "long")(text)
