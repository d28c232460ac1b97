"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyfit.functions.ragged import ArrowColumn, lengths_to_offsets, spans
from tallyfit.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    distinct_per_row,
    mix,
    ngram_hashes,
)


@dataclass(frozen=True)
class MinHash:
    """When two texts are near duplicates, and the sketch that finds them.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Of each of ``n_minima`` minima the low ``bits`` are kept. The bands, and the estimate
    that a candidate must reach, each lose a pair right at the threshold with a chance of at most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_minima: int = 128
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be above 0 and at most 100 percent"
            )
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "A sketch keeps 1, 2, 4 or 8 bits of each minimum and fills whole 64-bit words"
            )
        self.band_shape()

    def band_shape(self) -> tuple[int, int]:
        """The number of bands and the minima in each: the longest bands, and the fewest, that keep the miss rate."""
        for width in range(self.n_minima, 0, -1):
            for n_bands in range(1, self.n_minima // width + 1):
                if (1 - (self.min_percent / 100) ** width) ** n_bands <= self.miss_rate:
                    return n_bands, width
        raise ValueError(
            f"{self.n_minima} minima are too few for a similarity of {self.min_percent} percent"
        )

    def least_estimate(self) -> float:
        """The estimate below which a candidate is dropped, from the binomial tail of a pair at the threshold."""
        n = self.n_minima
        differs = (1 - self.min_percent / 100) * (1 - 0.5**self.bits)
        within = accumulate(
            math.comb(n, k) * differs**k * (1 - differs) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(chance < 1 - self.miss_rate for chance in within) + 0.5
        )

    def shingle_sets(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """The sorted 64-bit hashes of each text's distinct shingles, laid end to end, and the size of each set."""
        words = Words.of(texts, LOWER_CASE_TABLE)
        n = self.shingle_words
        # Zeros after each text complete the one shingle of a text that is too short.
        starts = lengths_to_offsets(words.counts + n)
        padded = np.zeros(starts[-1], dtype=np.uint64)
        padded[spans(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - n + 1, words.counts > 0)
        return distinct_per_row(
            ngram_hashes(padded, n)[spans(starts[:-1], counts)], counts
        )

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each set's lowest value under each of the hash functions; zeros for an empty set."""
        values = shingles.astype(np.uint32)
        firsts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix(np.arange(self.n_minima, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.zeros((len(sizes), self.n_minima), dtype=np.uint64)
        minima[sizes > 0] = np.transpose(
            [np.minimum.reduceat(values * factor, firsts) for factor in multipliers]
        )
        # A product's low bits depend on few bits of the shingle, so the minima are scrambled once more.
        return mix(minima + (np.arange(self.n_minima, dtype=np.uint64) << 32))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One hash for each band of each set."""
        n_bands, width = self.band_shape()
        return (
            minima[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of all minima of each set, side by side in 64-bit words."""
        low = (minima & np.uint64((1 << self.bits) - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        return (
            (low << np.arange(0, 64, self.bits, dtype=np.uint64))
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The similarity that packed signatures suggest, corrected for low bits that agree by chance."""
        differing = np.bitwise_or.reduce(
            [(first ^ second) >> shift for shift in range(self.bits)]
        )
        return self._corrected(
            np.bitwise_count((differing & self._lowest_bits()).view(np.uint64)).sum(
                axis=-1
            )
        )

    def estimate_column(self, first: str, second: str) -> Column:
        """The same estimate from two columns of packed signatures."""
        differing = " | ".join(
            f"shiftright(a ^ b, {shift})" for shift in range(self.bits)
        )
        counts = f"zip_with({first}, {second}, (a, b) -> bit_count(({differing}) & {self._lowest_bits()}L))"
        return self._corrected(expr(f"aggregate({counts}, 0, (total, n) -> total + n)"))

    def is_link(
        self, n_common: np.ndarray, first_size: np.ndarray, second_size: np.ndarray
    ) -> np.ndarray:
        """The exact test on full sets, in whole numbers."""
        return 100 * n_common >= self.min_percent * (
            first_size + second_size - n_common
        )

    def _lowest_bits(self) -> int:
        return int(
            np.uint64(sum(1 << at for at in range(0, 64, self.bits))).view(np.int64)
        )

    def _corrected(self, n_differing):
        return 1 - n_differing / (self.n_minima * (1 - 0.5**self.bits))
