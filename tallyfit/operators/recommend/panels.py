"""Score rating vectors within a task against a panel: a model partition covering a subset of candidate movies.

Scores are computed as a dense block for a small batch of users and immediately reduced to the top k or to the
requested entries, so the full user-by-movie score matrix is never materialised as rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.functions.numbers import RANK_SCALE
from tallyfit.functions.ragged import (
    lists_to_matrix,
    slice_by_budget,
    find_equal_runs,
    flatten_values,
    list_lengths,
    find_in_sorted,
    numbered,
    lengths_to_offsets,
    spans,
)

VALUES_PER_STEP = 200_000
DENSITY_THRESHOLD = 1 / 16
MAX_DENSE_VALUES = 20_000_000
SHORTLIST_FRACTION = 1 / 7
MAX_SHORTLIST_VALUES = 8_000_000

# Sort keys pack the rounded score into the high bits and the candidate's position into the low bits to break ties.
POSITION_BITS = 21
MAX_PANEL_CANDIDATES = 1 << POSITION_BITS
_NO_SCORE = -(2.0**41)
_SEEN = np.iinfo(np.int64).min
_RECOMMENDATION_DTYPE = np.dtype(
    [("movie_id", "i8"), ("score", "f8"), ("is_filled", "?")]
)


class ViewerBatch(NamedTuple):
    """Rows of a record batch with equal-length rating vectors, stacked into matrices."""

    rows: np.ndarray
    movies: np.ndarray
    ratings: np.ndarray
    latent: np.ndarray | None


class Scorer(NamedTuple):
    """Candidate ids in ascending order, and a function that scores all of them; NaN means no score.

    A ``shortlist`` scores only the likely top candidates and appends an upper bound on the scores of all the others.
    """

    candidates: np.ndarray
    score: Callable[[ViewerBatch], np.ndarray]
    shortlist: "Scorer | None" = None


class LinkPanel:
    """A column block of a sparse movie-by-movie matrix, used for scoring. Each row is stored either dense or sparse.

    Rows are loaded in chunks to avoid an extra copy of all the entries.
    """

    def __init__(self, panel: pa.Table):
        movie_ids = panel["movie_id"].to_numpy()
        self._by_id = np.argsort(movie_ids)
        self._ids = movie_ids[self._by_id]
        # Append an empty sentinel row for movies that are missing from the matrix.
        self.left_total = np.append(panel["left_total"].to_numpy(), 0.0)
        self.diagonal = np.append(panel["diagonal"].to_numpy(), 1.0)
        lengths = np.append(list_lengths(panel["partners"]), 0)
        row_chunks = list(slice_by_budget(lengths[:-1], VALUES_PER_STEP))
        self.candidates = np.sort(
            pc.unique(pc.list_flatten(panel["partners"])).to_numpy()
        )

        longest_rows = np.argsort(-lengths, kind="stable")[
            : MAX_DENSE_VALUES // max(1, len(self.candidates))
        ]
        dense_rows = np.sort(
            longest_rows[
                lengths[longest_rows] > DENSITY_THRESHOLD * len(self.candidates)
            ]
        )
        self._dense = np.zeros((len(dense_rows) + 1, len(self.candidates)))
        self._dense_slot = np.zeros_like(lengths)
        self._dense_slot[dense_rows] = np.arange(1, len(dense_rows) + 1)
        self._sparse_lengths = np.where(self._dense_slot > 0, 0, lengths)
        self._starts = lengths_to_offsets(self._sparse_lengths)
        self._columns, self._values = np.empty(
            self._starts[-1], dtype=np.int32
        ), np.empty(self._starts[-1])
        for rows in row_chunks:
            partner_ids, positions = numbered(flatten_values(panel["partners"][rows]))
            columns = np.searchsorted(self.candidates, partner_ids)[positions]
            values = flatten_values(panel["products"][rows])
            slots = np.repeat(self._dense_slot[rows], lengths[rows])
            is_dense = slots > 0
            sparse_slice = slice(self._starts[rows.start], self._starts[rows.stop])
            self._dense[slots[is_dense], columns[is_dense]] = values[is_dense]
            self._columns[sparse_slice], self._values[sparse_slice] = (
                columns[~is_dense],
                values[~is_dense],
            )

    def rows_of(self, movie_ids: np.ndarray) -> np.ndarray:
        """Return the row index of each movie id. Unknown ids map to the sentinel row."""
        positions, is_known = find_in_sorted(self._ids, movie_ids)
        return np.where(is_known, self._by_id[positions], len(self._ids))

    def mix(self, rows: np.ndarray, *weight_sets: np.ndarray) -> list[np.ndarray]:
        """Compute the weighted sum of each viewer's matrix rows, once per set of weights."""
        if len(self._dense) == 1:
            sums = np.zeros((len(rows), len(weight_sets), len(self.candidates)))
        else:
            sums = np.stack(weight_sets, axis=1) @ self._dense[self._dense_slot[rows]]
        lengths = self._sparse_lengths[rows]
        entries = spans(self._starts[rows].ravel(), lengths.ravel())
        flat_indices = (
            np.repeat(np.arange(len(rows)) * sums[0].size, lengths.sum(axis=1))
            + self._columns[entries]
        )
        for i, weights in enumerate(weight_sets):
            terms = np.repeat(weights.ravel(), lengths.ravel()) * self._values[entries]
            np.add.at(sums.reshape(-1), flat_indices + i * len(self.candidates), terms)
        return list(sums.swapaxes(0, 1))

    def leading_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates with the largest entries and their dense columns.

        An extra final column holds each row's upper bound over the remaining candidates.
        """
        column_max = self._dense.max(axis=0)
        np.maximum.at(column_max, self._columns, self._values)
        n_rows = len(self._dense_slot)
        top_indices = _shortlist_candidates(column_max, n_rows)
        column_map = np.full(len(column_max), len(top_indices))
        column_map[top_indices] = np.arange(len(top_indices))
        columns = np.zeros((n_rows, len(top_indices) + 1))
        indices = (
            np.repeat(np.arange(n_rows) * columns.shape[1], np.diff(self._starts))
            + column_map[self._columns]
        )
        columns.reshape(-1)[indices] = self._values
        columns[:, -1] = 0
        np.maximum.at(columns.reshape(-1), indices, self._values)
        other_indices = np.flatnonzero(column_map == len(top_indices))
        for row in np.flatnonzero(self._dense_slot):
            values = self._dense[self._dense_slot[row]]
            columns[row, :-1], columns[row, -1] = values[top_indices], values[
                other_indices
            ].max(initial=0)
        return self.candidates[top_indices], columns


def user_based_scorer(links: LinkPanel, joins_log: bool) -> Scorer:
    """Build a scorer that adds the cosine-weighted average of other users' centred ratings to the viewer's mean.

    Cosine similarity is a dot product of unit vectors, so the sum over other users can be pre-aggregated per movie,
    avoiding pairwise user comparisons. If ``joins_log`` is set, the viewer is treated as appended to the rating log
    and adds a self-similarity of 1 to the total weight.
    """
    shortlist_ids, columns = links.leading_columns()

    def score(viewers: ViewerBatch, only_shortlisted: bool = False) -> np.ndarray:
        rows = links.rows_of(viewers.movies)
        unit_ratings = viewers.ratings / np.linalg.norm(
            viewers.ratings, axis=1, keepdims=True
        )
        total_similarity = (unit_ratings * links.left_total[rows]).sum(
            axis=1, keepdims=True
        ) + joins_log
        weights = unit_ratings / np.where(total_similarity > 0, total_similarity, 1.0)
        scores = (
            (weights[:, None] @ columns[rows])[:, 0]
            if only_shortlisted
            else links.mix(rows, weights)[0]
        )
        scores += viewers.ratings.mean(axis=1, keepdims=True)
        return scores

    return Scorer(
        links.candidates,
        score,
        Scorer(shortlist_ids, partial(score, only_shortlisted=True)),
    )


def item_based_scorer(links: LinkPanel, joins_log: bool) -> Scorer:
    """Build a scorer that averages the viewer's ratings, weighted by each movie's cosine similarity to the candidate.

    The candidate's norm cancels out. If ``joins_log`` is set, the viewer is treated as appended to the rating log,
    which only increases the norms of the movies they rated.
    """

    def score(viewers: ViewerBatch) -> np.ndarray:
        rows = links.rows_of(viewers.movies)
        inverse_norm = 1 / np.sqrt(
            links.diagonal[rows] + joins_log * viewers.ratings**2
        )
        weighted_sum, total_weight = links.mix(
            rows, inverse_norm * viewers.ratings, inverse_norm
        )
        with np.errstate(invalid="ignore"):
            return weighted_sum / total_weight

    return Scorer(links.candidates, score)


def latent_panel(rows: pa.Table) -> pa.Table:
    """Return the movie factors sorted by movie id."""
    return rows.select(["movie_id", "factors"]).sort_by("movie_id")


def latent_scorer(panel: pa.Table, n_components: int) -> Scorer:
    """Build a scorer that computes the dot product of the viewer's and the candidate's latent vectors."""
    candidates = panel["movie_id"].to_numpy()
    factors = np.ascontiguousarray(lists_to_matrix(panel["factors"], n_components).T)
    shortlist = _shortlist_candidates(np.linalg.norm(factors, axis=0), n_components)
    top_factors = np.ascontiguousarray(factors[:, shortlist])
    other_factors = np.delete(factors, shortlist, axis=1)
    low = other_factors.min(axis=1)
    high = other_factors.max(axis=1)
    norm = np.linalg.norm(other_factors, axis=0).max()

    def score_shortlist(viewers: ViewerBatch) -> np.ndarray:
        box_bound = np.maximum(viewers.latent * low, viewers.latent * high).sum(axis=1)
        norm_bound = np.linalg.norm(viewers.latent, axis=1) * norm
        return np.column_stack(
            [viewers.latent @ top_factors, np.minimum(box_bound, norm_bound)]
        )

    return Scorer(
        candidates,
        lambda viewers: viewers.latent @ factors,
        Scorer(candidates[shortlist], score_shortlist),
    )


def best_unseen(scorer: Scorer, batch: pa.RecordBatch, k: int) -> dict[str, np.ndarray]:
    """Return each viewer's top ``k`` unrated candidates.

    Candidates are ranked by score rounded to nine decimals, with unscored ones last and ties broken by lowest id.
    A viewer is scored against all candidates only if their k-th shortlist score does not exceed the upper bound.
    """
    k = min(k, len(scorer.candidates))
    results = np.zeros((len(batch), k), dtype=_RECOMMENDATION_DTYPE)
    needs_full_scan = np.ones(len(batch), dtype=bool)
    if (shortlist := scorer.shortlist) and len(shortlist.candidates) >= k:
        for viewers in _iter_viewer_batches(
            batch, needs_full_scan, len(shortlist.candidates)
        ):
            scores = shortlist.score(viewers)
            results[viewers.rows] = top_k = _select_top_k(
                scores[:, :-1], shortlist.candidates, viewers, k
            )
            kth_best = top_k[:, -1]
            upper_bound = scores[:, -1]
            needs_full_scan[viewers.rows] = ~kth_best["is_filled"] | (
                kth_best["score"] <= upper_bound + 2 / RANK_SCALE
            )
    for viewers in _iter_viewer_batches(batch, needs_full_scan, len(scorer.candidates)):
        results[viewers.rows] = _select_top_k(
            scorer.score(viewers), scorer.candidates, viewers, k
        )
    rows, ranks = np.nonzero(results["is_filled"])
    columns = {name: results[name][rows, ranks] for name in ("movie_id", "score")}
    return {"row": rows, "rec_rank": (ranks + 1).astype(np.int32), **columns}


def wanted_scores(scorer: Scorer, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Score the movies in each viewer's ``wanted`` list, omitting those that are not candidates."""
    requested_ids = flatten_values(batch["wanted"])
    n_requested = list_lengths(batch["wanted"])
    offsets = lengths_to_offsets(n_requested)
    scores = np.empty(len(requested_ids))
    positions, is_candidate = find_in_sorted(scorer.candidates, requested_ids)
    for viewers in _iter_viewer_batches(batch, n_requested > 0, len(scorer.candidates)):
        entries = spans(offsets[viewers.rows], n_requested[viewers.rows])
        viewer_indices = np.repeat(
            np.arange(len(viewers.rows)), n_requested[viewers.rows]
        )
        scores[entries] = scorer.score(viewers)[viewer_indices, positions[entries]]
    rows = np.repeat(np.arange(len(batch)), n_requested)
    return {
        "row": rows[is_candidate],
        "movie_id": requested_ids[is_candidate],
        "score": scores[is_candidate],
    }


def _shortlist_candidates(
    priorities: np.ndarray, values_per_candidate: int
) -> np.ndarray:
    shortlist_size = min(
        int(SHORTLIST_FRACTION * len(priorities)),
        MAX_SHORTLIST_VALUES // values_per_candidate,
    )
    return np.sort(np.argsort(-priorities)[:shortlist_size])


def _select_top_k(
    scores: np.ndarray, candidates: np.ndarray, viewers: ViewerBatch, k: int
) -> np.ndarray:
    tie_breaker = np.arange(len(candidates) - 1, -1, -1)
    rounded = scores * RANK_SCALE
    keys = np.fmax(np.rint(rounded, out=rounded), _NO_SCORE, out=rounded).astype(
        np.int64
    )
    keys <<= POSITION_BITS
    keys += tie_breaker
    positions, is_candidate = find_in_sorted(candidates, viewers.movies)
    keys[np.nonzero(is_candidate)[0], positions[is_candidate]] = _SEEN
    keys.partition(-k, axis=1)
    keys = np.sort(keys[:, -k:], axis=1)[:, ::-1]
    positions = tie_breaker[keys % MAX_PANEL_CANDIDATES]
    top_k = np.empty(keys.shape, dtype=_RECOMMENDATION_DTYPE)
    top_k["movie_id"], top_k["is_filled"] = candidates[positions], keys != _SEEN
    top_k["score"] = _snap_scores_to_ratings(
        scores[np.arange(len(scores))[:, None], positions], viewers.ratings
    )
    return top_k


def _snap_scores_to_ratings(scores: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Snap scores within floating-point error of a viewer's rating to it, so a single-rating weighted mean is exact."""
    matching = np.where(
        np.abs(scores[:, :, None] - ratings[:, None]) < 1e-13, ratings[:, None], 0
    ).max(axis=2)
    return np.where(matching > 0, matching, scores)


def _iter_viewer_batches(
    batch: pa.RecordBatch, chosen: np.ndarray, n_candidates: int
) -> Iterator[ViewerBatch]:
    """Yield the rows in the ``chosen`` mask, grouped by vector length in batches that fit in the CPU cache."""
    lengths = list_lengths(batch["movies"])
    movies = flatten_values(batch["movies"])
    ratings = flatten_values(batch["ratings"])
    latent = (
        flatten_values(batch["latent"]).reshape(len(batch), -1)
        if "latent" in batch.schema.names
        else None
    )
    offsets = lengths_to_offsets(lengths)
    by_length = np.flatnonzero(chosen)[np.argsort(lengths[chosen], kind="stable")]
    for run_start, n_rows in zip(*find_equal_runs(lengths[by_length])):
        length = lengths[by_length[run_start]]
        batch_size = max(
            1, VALUES_PER_STEP // (n_candidates * (length if latent is None else 2))
        )
        for start in range(run_start, run_start + n_rows, batch_size):
            rows = by_length[start : min(start + batch_size, run_start + n_rows)]
            cells = offsets[rows, None] + np.arange(length)
            yield ViewerBatch(
                rows,
                movies[cells],
                ratings[cells],
                None if latent is None else latent[rows],
            )
