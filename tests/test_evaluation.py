"""Tests for the recommender evaluation jobs, using a rating log small enough to verify by hand.

Training ratings and the resulting recommendation lists, all with fewer than ten items:

    user  ratings   mean  user-based list                        item-based list
    1     A=3, B=4  3.5   D 3.5 + 6/49, E 3.5, C 3.5 - 6/49      D 4, C 3, E null
    2     A=4, C=3  3.5   B 3.5 + 6/37, D 3.5, E 3.5             B 4, D null, E null
    3     B=3, D=4  3.5   C 3.5, E 3.5, A 3.5 - 6/37             A 3, C null, E null
    4     E=2       2     A, B, C and D, all 2                   A, B, C and D, all null

User 1 has a cosine similarity of 12/25 with users 2 and 3, and all other pairs have 0. So user 1's predicted rating
for D is 3.5 + (12/25 * 0.5) / (1 + 24/25), and user 2's for B is 3.5 + (12/25 * 0.5) / (1 + 12/25).
"""

import numpy as np
import pytest

from tallyfit.plans import recommender_quality
from tallyfit.plans.ratings import read_rating_log
from tests import made_up
from tests.support import assert_same_rows, expected_holdout_ids, write

A, B, C, D, E = range(10, 15)
TRAIN_RATINGS = [
    (1, A, 3),
    (1, B, 4),
    (2, A, 4),
    (2, C, 3),
    (3, B, 3),
    (3, D, 4),
    (4, E, 2),
]
# User 1 has two relevant ratings for the same movie, and user 4 has no relevant ratings.
TEST_RATINGS = [(1, C, 5), (1, C, 4), (2, D, 4), (3, A, 3), (4, A, 1)]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Write a 25-row log ordered so that the split holds out ``TEST_RATINGS``. Other rows repeat ``TRAIN_RATINGS``."""
    test_ids = expected_holdout_ids(range(1, 26))
    test_ratings = iter(TEST_RATINGS)
    train_ratings = iter(TRAIN_RATINGS * 3)
    rows = [
        next(test_ratings if rating_id in test_ids else train_ratings)
        for rating_id in range(1, 26)
    ]
    return write(
        tmp_path_factory.mktemp("by_hand"), movie_ratings=made_up.make_rating_log(rows)
    )


@pytest.mark.parametrize(
    "job",
    [recommender_quality.evaluate_user_based, recommender_quality.evaluate_item_based],
)
def test_precision_at_k_divides_hits_by_k_times_user_count(spark, log_dir, job):
    assert_same_rows(job(spark, log_dir), [(20, 5, 4, 2, 0.05)])


@pytest.mark.parametrize(("method", "n_hits"), [("user_based", 1), ("item_based", 2)])
def test_precision_at_2_differs_between_methods(spark, log_dir, method, n_hits):
    result = recommender_quality.evaluate_recommender(
        read_rating_log(spark, log_dir), method, k=2
    )
    assert_same_rows(result, [(20, 5, 4, n_hits, n_hits / 8)])


def test_precision_by_cutoff(spark, log_dir):
    hits_by_threshold = {3: [0, 1] + [3] * 8, 4: [0, 1] + [2] * 8, 5: [0, 0] + [1] * 8}
    expected = [
        (k, threshold, 4, n, n / (4 * k))
        for threshold, hits in hits_by_threshold.items()
        for k, n in enumerate(hits, start=1)
    ]
    assert_same_rows(recommender_quality.precision_by_cutoff(spark, log_dir), expected)


def test_rating_errors_include_repeat_ratings_and_skip_null_predictions(spark, log_dir):
    errors_by_method = {
        "user_based": [1.5 + 6 / 49, 0.5 + 6 / 49, 0.5, 0.5 - 6 / 37, 1],
        "item_based": [2, 1, 0],
    }
    expected = [
        (method, len(errors), np.mean(np.square(errors)), np.mean(errors))
        for method, errors in errors_by_method.items()
    ]
    assert_same_rows(
        recommender_quality.heldout_rating_errors(spark, log_dir), expected
    )
