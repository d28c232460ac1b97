"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The model predicts *slots*. A slot's base-``WIDTH`` digits identify its class, its subclass and its index within the
subclass, and its probability is the product of one small softmax per digit. Each feature, an n-gram or skip-gram of
preceding slots, adds one row of a hashed weight table to the logits of each softmax.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyfit.functions.ragged import lengths_to_offsets, spans
from tallyfit.llm.words import GOLDEN, MIX_FIRST

WIDTH = 16
N_LEVELS = 3
N_SLOTS = WIDTH**N_LEVELS
BATCH_TOKENS = 16_384
INITIAL_STEP_SIZE = 0.1
MAX_WEIGHT = 8.0

Contexts = tuple[tuple[int, ...], ...]

# Multiplying by the identity makes a transposed matrix contiguous several times faster than a strided copy.
_IDENTITY = np.eye(WIDTH, dtype=np.float32)


@dataclass
class MaxEnt:
    """A maximum-entropy model over slots.

    ``contexts`` holds each feature's context offsets, and ``visits`` counts the updates to each weight row. ``bias``
    holds the log prior of each member within its class, so a model with zero weights is the unigram model.
    """

    contexts: Contexts
    bias: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, contexts: Contexts, slot_mass: np.ndarray, table_bits: int
    ) -> "MaxEnt":
        """Create a unigram model with probabilities proportional to ``slot_mass``, which must be positive."""
        levels = [
            slot_mass.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
            for level in range(N_LEVELS)
        ]
        bias = np.log(
            np.concatenate([mass / mass.sum(axis=1, keepdims=True) for mass in levels])
        )
        weights = np.zeros((1 << table_bits, WIDTH), dtype=np.float32)
        return cls(
            contexts,
            bias.astype(np.float32),
            weights,
            np.zeros(len(weights), dtype=np.int64),
        )

    def log10_probabilities(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each slot's conditional log10 probability, for concatenated sequences of the given ``lengths``."""
        log_probs = (
            np.log10(exp_logits.take(targets) / _row_sums(exp_logits))
            for _, exp_logits, targets in self._softmaxes(slots, lengths)
        )
        return np.concatenate(
            [by_level.sum(axis=0, dtype=float) for by_level in log_probs]
        )

    def learn(self, slots: np.ndarray, lengths: np.ndarray) -> None:
        """Run one pass of mini-batch gradient ascent on the log likelihood.

        A weight row's learning rate decays with its update count so far, and with its update count in the current
        batch, because gradients are summed over the batch.
        """
        gradients = np.empty((WIDTH, len(self.weights)), dtype=np.float32)
        for rows, exp_logits, targets in self._softmaxes(slots, lengths):
            normalizers = _row_sums(exp_logits)
            terms = np.empty(rows.shape)
            exp_logits.ravel()[targets] -= normalizers
            # Process one column at a time to keep the scatter-add in the CPU cache.
            for column_gradient, residuals in zip(
                gradients, _IDENTITY @ exp_logits.reshape(-1, WIDTH).T
            ):
                terms[:] = residuals.reshape(normalizers.shape) / normalizers
                column_gradient[:] = np.bincount(
                    rows.ravel(), terms.ravel(), len(column_gradient)
                )
            n_visits = np.bincount(rows.ravel(), minlength=len(self.visits))
            gradients /= np.float32(
                1 / INITIAL_STEP_SIZE + self.visits / WIDTH + n_visits * (len(rows) / 4)
            )
            self.weights -= gradients.T @ _IDENTITY
            self.visits += n_visits
        np.clip(self.weights, -MAX_WEIGHT, MAX_WEIGHT, out=self.weights)

    def _softmaxes(
        self, slots: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward pass one batch at a time.

        Yield, by level and token, each feature's weight row index, the exponentiated logits and the target's flat
        index into them.
        """
        features = self._features(slots, lengths)
        strides = WIDTH ** np.arange(N_LEVELS)[::-1, None]
        classes, child_indices = np.divmod(np.arange(N_SLOTS) // strides, WIDTH)
        classes += (WIDTH ** np.arange(N_LEVELS)[:, None] - 1) // (WIDTH - 1)
        n_batches = math.ceil(len(slots) / BATCH_TOKENS)
        for batch, hashes in zip(
            np.array_split(slots, n_batches),
            np.array_split(features, n_batches, axis=1),
        ):
            nodes = classes.take(batch, axis=1)
            rows = (hashes[:, None] + nodes) & (len(self.weights) - 1)
            logits = self.bias.take(nodes, axis=0)
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            targets = np.arange(0, logits.size, WIDTH).reshape(
                nodes.shape
            ) + child_indices.take(batch, axis=1)
            yield rows, np.exp(logits, out=logits), targets

    def _features(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each context of each token. Sequences are left-padded with a sentinel outside the slot range."""
        max_distance = max(map(max, self.contexts))
        offsets = lengths_to_offsets(lengths + max_distance)
        padded = np.full(offsets[-1], N_SLOTS, dtype=np.uint64)
        positions = spans(offsets[:-1], lengths)
        padded[max_distance:][positions] = slots
        features = np.empty((len(self.contexts), len(slots)), dtype=np.int64)
        for i, distances in enumerate(self.contexts):
            hashed = np.uint64((i + 1) * MIX_FIRST % 2**64)
            for distance in distances:
                hashed = (
                    hashed + padded[max_distance - distance : -distance]
                ) * np.uint64(GOLDEN)
            features[i] = ((hashed ^ (hashed >> 29)) * np.uint64(MIX_FIRST) >> 32)[
                positions
            ]
        return features


def _row_sums(exp_logits: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix product, which is much faster than a reduction over such a short axis."""
    return exp_logits @ np.ones(WIDTH, dtype=np.float32)
