"""Language-agnostic, document-level text quality features: length, repetition and composition."""

import string

import numpy as np
import pyarrow as pa

from tallyfit.llm.words import (
    GOLDEN,
    LOWER_CASE_TABLE,
    Words,
    distinct_per_row,
    mix,
    row_sums,
)

LONGEST_WORD_BIN = 20
WORD_BUCKETS = 64
LENGTH_KNOTS = (8, 16, 32, 64, 128, 512)

# Lowercase letters, uppercase letters and digits each form one class; every punctuation mark has its own class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for chars in _CHAR_CLASSES] + [byte > 127]
        for byte in range(256)
    ],
    dtype=float,
)
_LINES_AS_WORDS = bytes.maketrans(b" \n", b"\0 ")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, with nearly all values between 0 and 1. Null texts are treated as empty."""
    words = Words.of(texts, LOWER_CASE_TABLE)
    lines = Words.of(texts, _LINES_AS_WORDS)
    hashes, counts = words.hashes(), words.counts
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.first_word[:-1][counts > 0]] = 0
    raw_bytes = np.frombuffer(words.written, dtype=np.uint8)
    text_slices = (
        raw_bytes[start : stop - 1]
        for start, stop in zip(words.text_starts, words.text_starts[1:])
    )
    char_class_hist = (
        np.array([np.bincount(text, minlength=256) for text in text_slices])
        @ _BYTE_CLASSES
    )
    word_length_hist = _histograms(
        np.minimum(words.lengths, LONGEST_WORD_BIN) - 1, counts, LONGEST_WORD_BIN
    )
    vocab_hist = _histograms(
        (hashes * np.uint64(GOLDEN) >> 32).view(np.int64) % WORD_BUCKETS,
        counts,
        WORD_BUCKETS,
    )
    repetition_features = [
        _repeated_share(hashes, counts),
        _repeated_share(mix(prev_hashes) + hashes, counts),
        _repeated_share(lines.hashes(), lines.counts),
        row_sums(hashes == prev_hashes, counts) / np.maximum(counts, 1),
        _normalize_histograms(vocab_hist).max(axis=1),
    ]
    length_features = [
        *(np.minimum(counts / knot, 1) for knot in LENGTH_KNOTS),
        np.log1p(counts) / 10,
        np.log1p(counts / np.maximum(lines.counts, 1)) / 5,
        np.log1p(row_sums(words.lengths, counts) / np.maximum(counts, 1)) / 2,
    ]
    composition_features = (
        np.sqrt(_normalize_histograms(hist))
        for hist in (char_class_hist, word_length_hist, vocab_hist)
    )
    return np.column_stack(
        [*repetition_features, *length_features, *composition_features]
    )


def _repeated_share(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - distinct_per_row(values, counts)[1]) / np.maximum(counts, 1)


def _histograms(bins: np.ndarray, counts: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(counts)) * n_bins, counts) + bins
    return np.bincount(flat_indices, minlength=len(counts) * n_bins).reshape(-1, n_bins)


def _normalize_histograms(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
