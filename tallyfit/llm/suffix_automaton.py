"""Suffix automaton over word hashes (Blumer et al., 1985) that tracks the first document containing each substring."""

from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np

SEPARATOR = 0


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, using at most 76 bytes per indexed symbol.

    A state's outgoing transitions are at ``first_move[state] .. first_move[state + 1]``, sorted by symbol.
    ``earliest`` is the lowest document id among the passages that contain the state's substrings.
    """

    first_move: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    suffix_link: np.ndarray
    longest: np.ndarray
    earliest: np.ndarray

    @classmethod
    def of(cls, passages: Iterable[tuple[int, list[int]]]) -> "SuffixAutomaton":
        """Index ``(doc_id, symbols)`` passages, given in ascending id order. Matches never cross passage boundaries."""
        transitions = [{}]
        link = [-1]
        longest = [0]
        earliest = [0]
        last = 0
        for doc_id, passage in passages:
            for symbol in (*passage, SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                longest.append(longest[state] + 1)
                earliest.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(symbol, last)) == last
                ):
                    state = link[state]
                if state < 0:
                    continue
                if longest[target] == longest[state] + 1:
                    link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                longest.append(longest[state] + 1)
                earliest.append(earliest[target])
                link[target] = link[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = link[state]
        return cls(
            *_flatten_transitions(transitions),
            np.int32(link),
            np.int32(longest),
            np.int64(earliest),
        )

    def matching_statistics(self, passage: list[int], before_doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each position, in documents with id < ``before_doc_id``."""
        offsets, symbols, targets, link, longest, earliest = map(memoryview, self)
        lengths, state, length = [], 0, 0
        for symbol in passage:
            while True:
                stop = offsets[state + 1]
                idx = bisect_left(symbols, symbol, offsets[state], stop)
                if (
                    idx < stop
                    and symbols[idx] == symbol
                    and earliest[targets[idx]] < before_doc_id
                ):
                    state, length = targets[idx], length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = longest[state]
            lengths.append(length)
        return lengths


def _flatten_transitions(
    transitions: list[dict[int, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_transitions = np.fromiter(map(len, transitions), np.int32, len(transitions))
    symbols = np.fromiter(chain.from_iterable(transitions), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order = np.lexsort((symbols, np.repeat(np.arange(len(transitions)), n_transitions)))
    return (
        np.append(0, n_transitions.cumsum()).astype(np.int32),
        symbols[order],
        targets[order],
    )
