"""Test the recall and edge cases of the approximate nearest-neighbour search for similar users."""

import numpy as np
import pytest
from tallyfit.plans import ratings, ratings_sql
from tests import made_up
from tests.support import run_sql, write


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed ratings with few movies, one hot movie key, many ties and a user who rated every movie."""
    rng = np.random.default_rng(6)
    rows = [(user, 0, rng.integers(3, 6)) for user in range(500)]
    rows += [
        (user, rng.zipf(1.5) % 25, rng.integers(3, 6))
        for user in range(100, 600)
        for _ in range(user % 5)
    ]
    rows += [(1000, movie, 3) for movie in range(40)]
    return write(
        tmp_path_factory.mktemp("crowded"), movie_ratings=made_up.make_rating_log(rows)
    )


def assert_high_neighbour_recall(spark, data_dir):
    approx_df = (
        ratings.nearest_users_approx(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "neighbour_rank"])
    )
    exact_df = run_sql(data_dir, ratings_sql.NEAREST_USERS).to_pandas()
    pairs_df = run_sql(
        data_dir,
        f"WITH {ratings_sql.AGGREGATED_RATINGS_CTE}, {ratings_sql.USER_PAIRS} FROM user_pairs",
    ).to_pandas()
    expected_similarities = pairs_df.set_index(["user_a", "user_b"]).similarity.loc[
        list(zip(approx_df.user_id, approx_df.neighbour_id))
    ]
    np.testing.assert_allclose(approx_df.similarity, expected_similarities)
    assert (
        approx_df.user_id != approx_df.neighbour_id
    ).all() and not approx_df.duplicated(["user_id", "neighbour_id"]).any()
    assert (
        approx_df.neighbour_rank == approx_df.groupby("user_id").cumcount() + 1
    ).all()
    assert (
        approx_df.groupby("user_id").size().equals(exact_df.groupby("user_id").size())
    )
    top_k_thresholds = exact_df.groupby("user_id").similarity.min()
    assert (
        approx_df.similarity >= approx_df.user_id.map(top_k_thresholds) - 1e-9
    ).sum() >= 0.9 * len(exact_df)


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    assert_high_neighbour_recall(spark, data_dir)


@pytest.fixture(scope="module")
def outweighed_dir(tmp_path_factory):
    """Write ratings for users with eight unique top-rated movies and four shared movies.

    Each shared movie is also rated by 100 users who have no other ratings.
    """
    rows = [(user, user % 4, 5) for user in range(400)]
    rows += [(user, movie, 4) for user in range(1000, 1300) for movie in range(4)]
    rows += [
        (user, 8 * user + offset, 4.5)
        for user in range(1000, 1300)
        for offset in range(8)
    ]
    return write(
        tmp_path_factory.mktemp("outweighed"),
        movie_ratings=made_up.make_rating_log(rows),
    )


@pytest.mark.parametrize(
    "rows",
    [[(1, 1, 9)], [(1, 1, 5), (2, 2, 5)]],
    ids=["no_valid_rating", "no_shared_movie"],
)
def test_approximate_neighbours_are_empty_without_candidate_pairs(
    spark, tmp_path, rows
):
    assert (
        ratings.nearest_users_approx(
            spark, write(tmp_path, movie_ratings=made_up.make_rating_log(rows))
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write dense ratings where each user rated about 30 of 60 movies."""
    rng = np.random.default_rng(8)
    rows = [
        (user, movie, rng.integers(1, 6))
        for user in range(600)
        for movie in rng.integers(60, size=40)
    ]
    return write(
        tmp_path_factory.mktemp("busy"), movie_ratings=made_up.make_rating_log(rows)
    )
