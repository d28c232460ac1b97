"""Check recommenders against dense NumPy implementations, covering the small- and large-catalogue code paths."""

import pickle
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyfit.functions.ragged import matrix_to_lists
from tallyfit.operators.recommend import factorization, panels, products, recommenders
from tallyfit.operators.recommend.factorization import factorize
from tallyfit.operators.recommend.products import MovieProducts
from tallyfit.operators.recommend.ratings import RatingMatrix, aggregate_ratings
from tallyfit.operators.recommend.recommenders import fit_recommender
from tallyfit.operators.recommend.similarity import (
    estimate_movie_similarities,
    compute_movie_similarities,
)
from tallyfit.plans import (
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    recommender_quality,
)
from tallyfit.plans.recommender_quality_sql import HELDOUT_RATING_ERRORS
from tallyfit.storage import OutputFolder
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    expected_holdout_ids,
    physical_plan,
    read,
    run_sql,
    write,
)

SMALL_LOG = [
    (1, 10, 5),
    (1, 20, 3),
    (2, 10, 4),
    (2, 30, 2),
    (3, 20, 1),
    (3, 20, 3),
    (3, 30, 4),
]


def read_valid_ratings(data_dir) -> pd.DataFrame:
    return run_sql(
        data_dir, f"WITH {ratings_sql.VALID_RATINGS_CTE} FROM valid"
    ).to_pandas()


def read_profile_ratings(data_dir, condition) -> pd.DataFrame:
    return run_sql(
        data_dir, f"WITH {recommendations_sql.profiles(condition)} FROM profiles"
    ).to_pandas()


def to_dense_matrix(ratings_df: pd.DataFrame) -> pd.DataFrame:
    return (
        ratings_df.groupby(["user_id", "movie_id"])
        .rating.mean()
        .unstack(fill_value=0.0)
        .sort_index(axis=1)
    )


def low_rank_approximation(matrix: pd.DataFrame, rank: int) -> pd.DataFrame:
    u, singular_values, vt = np.linalg.svd(matrix.to_numpy(), full_matrices=False)
    return pd.DataFrame(
        u[:, :rank] * singular_values[:rank] @ vt[:rank], matrix.index, matrix.columns
    )


def get_top_ten_unseen(
    scores: pd.DataFrame, matrix: pd.DataFrame
) -> set[tuple[int, int]]:
    sort_keys = np.where(matrix.to_numpy() > 0, np.inf, -scores.to_numpy().round(9))
    top_indices = np.argsort(sort_keys, axis=1, kind="stable")[:, :10]
    rankings = zip(scores.index, top_indices, sort_keys)
    return {
        (user, scores.columns[i])
        for user, indices, user_keys in rankings
        for i in indices
        if user_keys[i] < np.inf
    }


def assert_close_to_exact_recommendations(
    recs_df: pd.DataFrame, id_column: str, scores: pd.DataFrame, expected_pairs: set
):
    actual_pairs = list(zip(recs_df[id_column], recs_df.movie_id))
    assert np.mean([pair in expected_pairs for pair in actual_pairs]) > 0.95
    assert len(actual_pairs) == pytest.approx(len(expected_pairs), rel=0.02)
    assert (
        np.abs(recs_df.score - [scores.at[pair] for pair in actual_pairs]).mean()
        < 0.005
    )


@pytest.fixture
def large_catalogue(monkeypatch):
    """Lower the size thresholds to force the code paths used for millions of movies and users."""
    monkeypatch.setattr(products, "CELLS_PER_SHARD", 120)
    monkeypatch.setattr(products, "PRODUCTS_PER_TILE", 700)
    monkeypatch.setattr(products, "PRODUCTS_PER_STEP", 2)
    monkeypatch.setattr(recommenders, "MAX_BROADCAST_MODEL_BYTES", 0)
    monkeypatch.setattr(recommenders, "PANEL_BYTES", 6_000)
    monkeypatch.setattr(recommenders, "CELLS_PER_PANEL_COPY", 250)
    monkeypatch.setattr(factorization, "MAX_BROADCAST_FACTOR_BYTES", 0)


@pytest.mark.parametrize(
    ("method", "score"), [("user_based", 3.731166), ("item_based", 3.720485)]
)
def test_score_matches_hand_computed_value(spark, method, score):
    matrix = RatingMatrix.from_log(
        spark.createDataFrame(made_up.make_rating_log(SMALL_LOG))
    )
    recs_df = fit_recommender(method, matrix).recommend(matrix)
    assert_same_rows(recs_df.where("user_id = 1"), [(1, 1, 30, score)], tolerance=1e-6)


def test_candidate_with_one_rated_neighbour_scores_exactly_that_rating(spark):
    rows = [(0, 0, 3), (0, 0, 3), (0, 0, 4)] + [
        (user, movie, 1 + user / 7) for user in range(1, 12) for movie in (0, user)
    ]
    matrix = RatingMatrix.from_log(spark.createDataFrame(made_up.make_rating_log(rows)))
    recs_df = (
        fit_recommender("item_based", matrix).recommend(matrix).where("user_id = 0")
    )
    assert_same_rows(
        recs_df, [(0, rank, rank, 10 / 3) for rank in range(1, 11)], tolerance=0
    )


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError, match="user_based, item_based, svd"):
        fit_recommender("popular", None)


def test_item_based_profiles_are_added_to_ratings_independently(spark, made_up_dir):
    ratings_df = read_valid_ratings(made_up_dir)
    new_user_id = 10**6
    recs_df = recommendations.recommend_profiles_item_based(
        spark, made_up_dir
    ).toPandas()
    for request_id, profile_df in read_profile_ratings(
        made_up_dir, "rec_method = 'item_based'"
    ).groupby("user_id"):
        matrix = to_dense_matrix(
            pd.concat([ratings_df, profile_df.assign(user_id=new_user_id)])
        )
        unit_vectors = matrix / np.linalg.norm(matrix, axis=0)
        weights = (unit_vectors.T @ unit_vectors)[profile_df.movie_id]
        expected = (weights @ profile_df.rating.to_numpy()) / weights.sum(axis=1)
        request_recs_df = recs_df[recs_df.request_id == request_id]
        np.testing.assert_allclose(
            request_recs_df.score, expected[request_recs_df.movie_id]
        )


def test_rejected_profiles_are_reported(spark, made_up_dir, tmp_path):
    recommendations.recommend_profiles_user_based(spark, made_up_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    expected_rejections = [
        (50, 2, "no_usable_pick"),
        (60, 0, "empty_profile"),
        (70, 0, "empty_profile"),
    ]
    assert_same_rows(output.table("refused_profiles").read(), expected_rejections)
    invalid_picks_df = (
        output.table("unusable_picks")
        .read()
        .where("request_id = 50")
        .select("pick_no", "status")
    )
    assert_same_rows(invalid_picks_df, [(1, "unknown_title"), (2, "bad_rating")])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ratings.movie_similarity, ratings_sql.MOVIE_SIMILARITY),
        (
            recommendations.recommend_all_user_based,
            recommendations_sql.RECOMMEND_ALL_USER_BASED,
        ),
        (
            recommendations.recommend_all_item_based,
            recommendations_sql.RECOMMEND_ALL_ITEM_BASED,
        ),
        (
            recommendations.recommend_profiles_user_based,
            recommendations_sql.RECOMMEND_PROFILES_USER_BASED,
        ),
        (recommender_quality.heldout_rating_errors, HELDOUT_RATING_ERRORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_non_broadcast_models_match_reference_sql(
    spark, made_up_dir, large_catalogue, job, sql
):
    assert_matches_sql(job(spark, made_up_dir), made_up_dir, sql)


def test_large_rating_log_is_not_shuffled_before_multiplication(
    spark, made_up_dir, monkeypatch
):
    monkeypatch.setattr(products, "CELLS_PER_SHARD", 50)
    products_df = products.product_rows(
        RatingMatrix.from_log(ratings.read_rating_log(spark, made_up_dir))
    )
    _, upstream_plan = physical_plan(products_df).split("MapInArrow")
    assert "Exchange" not in upstream_plan
    recs_df = recommendations.recommend_all_user_based(spark, made_up_dir)
    assert_matches_sql(
        recs_df, made_up_dir, recommendations_sql.RECOMMEND_ALL_USER_BASED
    )


def test_svd_recommendations_match_with_and_without_broadcast(
    spark, made_up_dir, request
):
    broadcast_recs = recommendations.recommend_all_svd(spark, made_up_dir).toArrow()
    request.getfixturevalue("large_catalogue")
    assert_same_rows(
        recommendations.recommend_all_svd(spark, made_up_dir),
        broadcast_recs,
        tolerance=1e-7,
    )


def test_factors_match_leading_singular_vectors(spark, data_dir):
    matrix = to_dense_matrix(read_valid_ratings(data_dir))
    factors_df = ratings.svd_factors(spark, data_dir).toPandas()
    users_df, movies_df = (
        factors_df[factors_df.side == side].sort_values("entity_id")
        for side in ("user", "movie")
    )
    assert (list(users_df.entity_id), list(movies_df.entity_id)) == (
        list(matrix.index),
        list(matrix.columns),
    )
    user_factors = np.stack(users_df.factors)
    movie_factors = np.stack(movies_df.factors)
    np.testing.assert_allclose(movie_factors.T @ movie_factors, np.eye(20), atol=1e-9)
    np.testing.assert_allclose(
        user_factors, matrix.to_numpy() @ movie_factors, atol=1e-9
    )
    np.testing.assert_allclose(
        np.linalg.norm(user_factors, axis=0),
        np.linalg.svdvals(matrix.to_numpy())[:20],
        rtol=1e-4,
    )


def test_svd_spectrum_matches_numpy(spark, data_dir):
    singular_values = np.linalg.svdvals(
        to_dense_matrix(read_valid_ratings(data_dir)).to_numpy()
    )
    energy_ratios = singular_values**2 / (singular_values**2).sum()
    expected = zip(
        range(1, 21),
        singular_values.tolist(),
        energy_ratios.tolist(),
        energy_ratios.cumsum().tolist(),
    )
    assert_same_rows(ratings.svd_spectrum(spark, data_dir), expected, tolerance=1e-4)


def test_low_rank_matrix_has_fewer_components(spark, tmp_path):
    rating_log = made_up.make_rating_log(
        (user, 30 * (user % 3) + offset, 1 + offset % 5)
        for user in range(30)
        for offset in range(30)
    )
    spectrum = ratings.svd_spectrum(
        spark, write(tmp_path, movie_ratings=rating_log)
    ).collect()
    assert [row.component for row in spectrum] == [1, 2, 3]
    assert 1 - 1e-9 < spectrum[-1].cumulative_share <= 1


def test_factorize_raises_when_not_converged(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(factorization, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(factorization, "EXTRA_DIRECTIONS", 0)
    with pytest.raises(ArithmeticError, match="not converged"):
        factorize(
            MovieProducts.of(
                RatingMatrix.from_log(ratings.read_rating_log(spark, made_up_dir))
            ),
            n_components=3,
        )


def test_low_dimensional_subspace_converges_to_leading_singular_vectors(
    spark, made_up_dir
):
    result = factorize(
        MovieProducts.of(
            RatingMatrix.from_log(ratings.read_rating_log(spark, made_up_dir))
        ),
        n_components=2,
    )
    _, singular_values, vt = np.linalg.svd(
        to_dense_matrix(read_valid_ratings(made_up_dir)).to_numpy()
    )
    movie_factors = np.stack(
        result.movie_factors.rows.toPandas().sort_values("movie_id").factors
    )
    np.testing.assert_allclose(result.singular_values, singular_values[:2], rtol=1e-5)
    np.testing.assert_allclose(np.abs(vt[:2] @ movie_factors), np.eye(2), atol=1e-3)


def test_svd_recommendations_for_all_users(spark, data_dir):
    matrix = to_dense_matrix(read_valid_ratings(data_dir))
    scores = low_rank_approximation(matrix, 20)
    recs_df = recommendations.recommend_all_svd(spark, data_dir).toPandas()
    assert_close_to_exact_recommendations(
        recs_df, "user_id", scores, get_top_ten_unseen(scores, matrix)
    )


def test_svd_profiles_are_added_to_ratings_as_one_batch(spark, data_dir):
    profiles_df = read_profile_ratings(
        data_dir, "coalesce(rec_method, '') NOT IN ('user_based', 'item_based')"
    )
    id_offset = 2**55
    matrix = to_dense_matrix(
        pd.concat(
            [
                read_valid_ratings(data_dir),
                profiles_df.assign(user_id=profiles_df.user_id + id_offset),
            ]
        )
    )
    scores = low_rank_approximation(matrix, 20)
    scores, matrix = (
        df.loc[id_offset:].rename(lambda user: user - id_offset)
        for df in (scores, matrix)
    )
    catalogue_ids = set(read(data_dir, "movies").movie_id)
    expected_pairs = {
        pair for pair in get_top_ten_unseen(scores, matrix) if pair[1] in catalogue_ids
    }
    recs_df = recommendations.recommend_profiles_svd(spark, data_dir).toPandas()
    assert_close_to_exact_recommendations(recs_df, "request_id", scores, expected_pairs)


def test_svd_precision_at_several_ranks(spark, data_dir):
    ratings_df = read_valid_ratings(data_dir)
    is_test = ratings_df.rating_id.isin(expected_holdout_ids(ratings_df.rating_id))
    matrix = to_dense_matrix(ratings_df[~is_test])
    relevant_df = ratings_df[is_test & (ratings_df.rating >= 4)]
    expected_hits = {
        rank: len(
            get_top_ten_unseen(low_rank_approximation(matrix, rank), matrix)
            & set(zip(relevant_df.user_id, relevant_df.movie_id))
        )
        for rank in (5, 10, 20, 40)
    }
    sweep = recommender_quality.svd_rank_sweep(spark, data_dir).collect()
    assert {row.n_components: row.n_hits for row in sweep} == pytest.approx(
        expected_hits, abs=2, rel=0.01
    )
    result = recommender_quality.evaluate_svd(spark, data_dir).first()
    assert result[:3] == ((~is_test).sum(), is_test.sum(), len(matrix))
    assert result.n_hits == pytest.approx(expected_hits[20], abs=2, rel=0.01)
    assert all(
        row.precision_at_10 == row.n_hits / (10 * len(matrix))
        for row in [result, *sweep]
    )


def test_methods_are_compared_on_the_same_two_splits(spark, data_dir):
    ratings_df = read_valid_ratings(data_dir)
    comparison_df = recommender_quality.compare_recommenders(spark, data_dir).toPandas()
    assert list(comparison_df.groupby(["seed", "test_percent"]).size().items()) == [
        ((7, 30), 3),
        ((42, 20), 3),
    ]
    for split_params, metrics_df in comparison_df.groupby(["seed", "test_percent"]):
        is_test = ratings_df.rating_id.isin(
            expected_holdout_ids(ratings_df.rating_id, *split_params)
        )
        matrix, relevant_df = (
            to_dense_matrix(ratings_df[~is_test]),
            ratings_df[is_test & (ratings_df.rating >= 4)],
        )
        user_vectors, movie_vectors = (
            df.div(np.linalg.norm(df, axis=1), axis=0) for df in (matrix, matrix.T)
        )
        user_similarity = user_vectors @ user_vectors.T
        movie_similarity = movie_vectors @ movie_vectors.T
        user_means = matrix[matrix > 0].mean(axis=1)
        weighted_deviations = user_similarity @ matrix[matrix > 0].sub(
            user_means, axis=0
        ).fillna(0)
        scores = {
            "user_based": weighted_deviations.div(user_similarity.sum(), axis=0).add(
                user_means, axis=0
            ),
            "item_based": (
                matrix @ movie_similarity / (np.sign(matrix) @ movie_similarity)
            ).fillna(0),
            "svd": low_rank_approximation(matrix, 20),
        }
        for row in metrics_df.itertuples():
            expected_hits = len(
                get_top_ten_unseen(scores[row.rec_method], matrix)
                & set(zip(relevant_df.user_id, relevant_df.movie_id))
            )
            assert row.n_hits == pytest.approx(
                expected_hits, abs=2 * (row.rec_method == "svd")
            )
            assert (row.n_users, row.precision_at_10) == (
                len(matrix),
                row.n_hits / (10 * len(matrix)),
            )
            assert row.is_best == (row.n_hits == metrics_df.n_hits.max())


def test_evaluation_with_user_limit_uses_lowest_user_ids(spark, made_up_dir):
    ratings_df = ratings.read_rating_log(spark, made_up_dir)
    result = recommender_quality.evaluate_recommender(
        ratings_df, "user_based", n_users=20
    ).first()
    expected_df = (
        recommender_quality.hits_per_user(spark, made_up_dir)
        .toPandas()
        .nsmallest(20, "user_id")
    )
    assert (result.n_users, result.n_hits, result.precision_at_10) == (
        20,
        expected_df.n_hits.sum(),
        expected_df.n_hits.sum() / 200,
    )


def test_similarities_above_threshold_are_exact_for_movies_with_few_ratings(
    spark, data_dir
):
    exact_sql = f"SELECT * EXCLUDE (n_common) FROM ({ratings_sql.MOVIE_SIMILARITY}) WHERE movie_a < movie_b"
    approx_df = ratings.movie_similarity_approx(spark, data_dir).where(
        "similarity > 0.100001"
    )
    assert_matches_sql(approx_df, data_dir, f"{exact_sql} AND similarity > 0.100001")


def test_sampled_movie_similarities_are_within_standard_error(spark):
    rng = np.random.default_rng(5)
    pairs = (
        (user, movie)
        for user in range(12_000)
        for movie in range(8)
        if rng.random() < 0.8**movie
    )
    rows = [(*pair, rng.integers(1, 6)) for pair in pairs]
    ratings_df = aggregate_ratings(spark.createDataFrame(made_up.make_rating_log(rows)))
    exact_df = compute_movie_similarities(
        MovieProducts.of(RatingMatrix.from_cells(ratings_df))
    ).withColumnRenamed("similarity", "exact")
    joined_df = (
        estimate_movie_similarities(ratings_df, standard_error=0.05)
        .join(exact_df, ["movie_a", "movie_b"])
        .toPandas()
    )
    assert len(joined_df) == 28
    assert 1e-4 < np.sqrt(((joined_df.similarity - joined_df.exact) ** 2).mean()) < 0.05


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_dense_panel_does_not_duplicate_entries_in_memory():
    movie_ids = np.arange(1500)
    entries = np.random.default_rng(2).random((1500, 1500))
    totals = {
        "movie_id": movie_ids,
        "left_total": entries.sum(axis=1),
        "diagonal": entries.diagonal(),
    }
    table = pa.table(
        {
            **totals,
            "partners": matrix_to_lists(np.tile(movie_ids, (1500, 1))),
            "products": matrix_to_lists(entries),
        }
    )
    serialized = pickle.dumps(panels.LinkPanel(table), pickle.HIGHEST_PROTOCOL)
    assert (
        measure_peak_memory(lambda: pickle.loads(serialized).leading_columns())
        < 1.5 * entries.nbytes
    )
    weighted_sums = pickle.loads(serialized).mix(
        np.array([[3, 7]]), np.array([[1.0, 2.0]])
    )
    np.testing.assert_allclose(weighted_sums[0][0], entries[3] + 2 * entries[7])


def test_tile_multiplication_with_hot_key_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(products, "PRODUCTS_PER_STEP", 20_000)
    movie_ids = np.arange(10) * 100 + np.random.default_rng(3).integers(
        100, size=(50_000, 10)
    ) * (np.arange(10) > 0)
    tile = pa.table(
        {
            "movies": matrix_to_lists(movie_ids),
            "ratings": matrix_to_lists(np.full(movie_ids.shape, 2.0)),
        }
    )
    batches = []
    assert (
        measure_peak_memory(
            lambda: batches.append(
                next(products._multiply_tile(tile, products.plain_ratings))
            )
        )
        < 40 * 500_000
    )
    counts = np.bincount(movie_ids.ravel())
    assert batches[0]["n_common"][0].as_py() == list(counts[counts > 0])
    assert batches[0]["products"][0].as_py() == list(4.0 * counts[counts > 0])
