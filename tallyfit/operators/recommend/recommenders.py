"""User-based, item-based and SVD recommenders. Model size depends on the number of movies, not the number of users.

A model within ``MAX_BROADCAST_MODEL_BYTES`` is broadcast, and scoring is a map over the users. A larger model is
partitioned into blocks of candidate movies; users are scored against each block, and the top-k results are merged.
"""

import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyfit.operators.ranking import top_k_per_group
from tallyfit.operators.recommend.factorization import (
    DEFAULT_COMPONENTS,
    MovieFactors,
    factorize,
)
from tallyfit.operators.recommend.panels import (
    MAX_PANEL_CANDIDATES,
    LinkPanel,
    Scorer,
    best_unseen,
    item_based_scorer,
    latent_panel,
    latent_scorer,
    user_based_scorer,
    wanted_scores,
)
from tallyfit.operators.recommend.products import MovieProducts, unit_against_centered
from tallyfit.operators.recommend.ratings import RatingMatrix
from tallyfit.operators.tiles import explode_buckets, hash_bucket
from tallyfit.session import repartition_across_cores, compute_task_count
from tallyfit.storage import checkpoint

METHODS = ("user_based", "item_based", "svd")
LIST_LENGTH = 10

MAX_BROADCAST_MODEL_BYTES = 320 << 20
PANEL_BYTES = 128 << 20
# Each block replica scores several times its own size in user data, so replicas stay a small part of the shuffle.
CELLS_PER_PANEL_COPY = 50_000_000

ModelBlock = LinkPanel | pa.Table
BlockBuilder = Callable[[pa.Table], ModelBlock]
ScorerBuilder = Callable[[ModelBlock], Scorer]
ResultSelector = Callable[[Scorer, pa.RecordBatch], dict[str, np.ndarray]]


class Recommender(ABC):
    """Base class for scoring users against a model. Subclasses define how the model is partitioned into blocks."""

    def __init__(
        self,
        model: DataFrame,
        n_movies: int,
        n_bytes: int,
        build_block: BlockBuilder,
        build_scorer: ScorerBuilder,
    ):
        self._model = model
        self._build_panel = build_block
        self._build_scorer = build_scorer
        self._fits_broadcast = (
            n_bytes <= MAX_BROADCAST_MODEL_BYTES and n_movies <= MAX_PANEL_CANDIDATES
        )
        self._n_panels = math.ceil(
            max(n_bytes / PANEL_BYTES, 2 * n_movies / MAX_PANEL_CANDIDATES)
        )

    def recommend(self, users: RatingMatrix, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top ``k`` unrated movies as the user's id, ``rec_rank``, ``movie_id`` and ``score``."""
        vectors = self._prepare(repartition_across_cores(users.vectors), users.owner)
        return self._best(vectors, [users.owner], users.n_cells, k)

    def predict(self, users: RatingMatrix, pairs: DataFrame) -> DataFrame:
        """Return a ``score`` per distinct user-movie pair, skipping unknown ids and pairs that are already rated."""
        requested = pairs.groupBy(users.owner).agg(
            collect_set("movie_id").alias("wanted")
        )
        to_score = users.vectors.join(requested, users.owner).withColumn(
            "wanted", array_except("wanted", "movies")
        )
        vectors = self._prepare(
            repartition_across_cores(checkpoint(to_score)), users.owner
        )
        return self._score(
            vectors,
            [users.owner],
            users.n_cells,
            wanted_scores,
            "movie_id bigint, score double",
        )

    def _prepare(self, vectors: DataFrame, owner: str) -> DataFrame:
        """Add any per-user columns the scorer needs. By default, return the vectors unchanged."""
        return vectors

    @abstractmethod
    def _panels(self) -> DataFrame:
        """Return the model rows with their block id in ``panel``. Each candidate belongs to exactly one block."""

    @cached_property
    def _shared(self) -> Broadcast:
        """The whole model, broadcast as one prebuilt block so that workers do not also hold its source rows."""
        table = self._model.toArrow()
        return self._model.sparkSession.sparkContext.broadcast(
            self._build_panel(table) if len(table) else None
        )

    def _best(
        self, vectors: DataFrame, keys: Sequence[str], n_cells: int, k: int
    ) -> DataFrame:
        if k < 1:
            raise ValueError("A list needs at least one place")
        columns = "rec_rank int, movie_id bigint, score double"
        top_k = self._score(vectors, keys, n_cells, partial(best_unseen, k=k), columns)
        return (
            top_k
            if self._fits_broadcast
            else top_k_per_group(top_k, keys, "score", "movie_id", k, "rec_rank")
        )

    def _score(
        self,
        vectors: DataFrame,
        keys: Sequence[str],
        n_cells: int,
        selector: ResultSelector,
        columns: str,
    ) -> DataFrame:
        schema = StructType(
            [*vectors.select(*keys).schema, *StructType.fromDDL(columns)]
        )
        task = _ScoringTask(self._build_panel, self._build_scorer, selector, list(keys))
        if self._fits_broadcast:
            broadcast_model = self._shared
            return vectors.mapInArrow(
                lambda batches: task.score(batches, broadcast_model.value), schema
            )

        n_blocks = self._n_panels
        n_shards = math.ceil(
            compute_task_count(
                vectors.sparkSession, n_cells * n_blocks, CELLS_PER_PANEL_COPY
            )
            / n_blocks
        )
        shards = vectors.withColumn("shard", hash_bucket(n_shards, *keys)).withColumn(
            "panel", explode_buckets(n_blocks)
        )
        blocks = self._panels().withColumn("shard", explode_buckets(n_shards))
        return (
            shards.unionByName(blocks, allowMissingColumns=True)
            .repartitionById(
                n_shards * n_blocks, col("shard") * n_blocks + col("panel")
            )
            .sortWithinPartitions(isnull("movie_id"))
            .mapInArrow(task.score_after_panel, schema)
        )


class NeighbourhoodRecommender(Recommender):
    """Recommender backed by a sparse movie-by-movie matrix."""

    def __init__(self, products: MovieProducts, build_scorer: ScorerBuilder):
        model = products.rows.select(
            "movie_id", "left_total", "diagonal", "partners", "products"
        )
        super().__init__(
            model, products.n_movies, products.n_bytes, LinkPanel, build_scorer
        )

    def _panels(self) -> DataFrame:
        block_entries = (
            self._model.selectExpr("movie_id", "inline(arrays_zip(partners, products))")
            .groupBy("movie_id", hash_bucket(self._n_panels, "partners").alias("panel"))
            .agg(collect_list(struct("partners", "products")).alias("entries"))
            .select("movie_id", "panel", "entries.partners", "entries.products")
        )
        totals = self._model.select(
            "movie_id",
            "left_total",
            "diagonal",
            explode_buckets(self._n_panels).alias("panel"),
        )
        return totals.join(block_entries, ["movie_id", "panel"], "left")


class LatentRecommender(Recommender):
    """Recommender backed by a low-rank reconstruction of the rating matrix."""

    def __init__(self, factors: MovieFactors):
        build_scorer = partial(latent_scorer, n_components=factors.width)
        super().__init__(
            factors.rows, factors.n_movies, factors.n_bytes, latent_panel, build_scorer
        )
        self._factors = factors

    def recommend_by_rank(
        self, users: RatingMatrix, ranks: Sequence[int], k: int = LIST_LENGTH
    ) -> DataFrame:
        """Recommend for each ``n_components`` in ``ranks``. Lower ranks reuse the leading factors without refitting."""
        vectors = self._prepare(repartition_across_cores(users.vectors), users.owner)
        by_rank = vectors.withColumn("n_components", explode(lit(list(ranks))))
        masked = by_rank.withColumn(
            "latent",
            expr("transform(latent, (x, axis) -> if(axis < n_components, x, 0D))"),
        )
        return self._best(
            masked, [users.owner, "n_components"], users.n_cells * len(ranks), k
        )

    def _prepare(self, vectors: DataFrame, owner: str) -> DataFrame:
        return self._factors.project(vectors, owner)

    def _panels(self) -> DataFrame:
        return self._model.withColumn("panel", hash_bucket(self._n_panels, "movie_id"))


def fit_recommender(
    method: str, matrix: RatingMatrix, newcomers: RatingMatrix | None = None
) -> Recommender:
    """Fit one of ``METHODS`` to score either the users in ``matrix`` or the new users in ``newcomers``.

    The neighbourhood methods score each new user as if only that user had been added to the training data, which
    needs no refit. SVD is fitted on the existing users and all new users together.
    """
    joins_log = newcomers is not None
    if method == "user_based":
        products = MovieProducts.of(matrix, unit_against_centered)
        return NeighbourhoodRecommender(
            products, partial(user_based_scorer, joins_log=joins_log)
        )
    if method == "item_based":
        return build_item_based_recommender(MovieProducts.of(matrix), joins_log)
    if method == "svd":
        products = MovieProducts.of(
            matrix.stacked_on(newcomers) if joins_log else matrix
        )
        return LatentRecommender(factorize(products, DEFAULT_COMPONENTS).movie_factors)
    raise ValueError(f"The method must be one of {', '.join(METHODS)}, not {method!r}")


def build_item_based_recommender(
    products: MovieProducts, joins_log: bool = False
) -> Recommender:
    """Build an item-based recommender from movie dot products or stored cosine similarities."""
    return NeighbourhoodRecommender(
        products, partial(item_based_scorer, joins_log=joins_log)
    )


class _ScoringTask(NamedTuple):
    """The callbacks and key columns a task needs to score batches of users against a model block."""

    build_panel: BlockBuilder
    build_scorer: ScorerBuilder
    select: ResultSelector
    keys: list[str]

    def score(
        self, batches: Iterable[pa.RecordBatch], block: ModelBlock | None
    ) -> Iterator[pa.RecordBatch]:
        """Score batches of users against a model block. Yield nothing if ``block`` is None."""
        scorer = None
        for batch in filter(len, batches) if block is not None else ():
            scorer = scorer or self.build_scorer(block)
            if len(scorer.candidates):
                selected = self.select(scorer, batch)
                result = batch.select(self.keys).take(selected.pop("row"))
                for name, values in selected.items():
                    result = result.append_column(
                        name, pa.array(values, from_pandas=True)
                    )
                yield result

    def score_after_panel(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build a block from the leading rows (non-null ``movie_id``), then score the remaining rows batch by batch."""
        buffer = []
        for batch in batches:
            n_block_rows = len(batch) - batch["movie_id"].null_count
            buffer.append(batch[:n_block_rows])
            if n_block_rows < len(batch):
                block = (
                    self.build_panel(pa.Table.from_batches(buffer))
                    if any(map(len, buffer))
                    else None
                )
                buffer.clear()
                yield from self.score(
                    itertools.chain([batch[n_block_rows:]], batches), block
                )
