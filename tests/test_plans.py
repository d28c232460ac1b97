"""Test physical plan properties that matter at scale, and job behaviour on empty tables."""

import re

import pytest

from tallyfit.cli import get_folder_jobs
from tallyfit.operators.recommend.ratings import RatingMatrix
from tallyfit.operators.recommend.recommenders import METHODS, fit_recommender
from tallyfit.plans import exams, ratings, segments
from tests import made_up
from tests.support import physical_plan, write


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write(
        tmp_path_factory.mktemp("empty"),
        **{
            name: build_table()[:0]
            for name, build_table in made_up.TABLE_BUILDERS.items()
        }
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (ratings.user_rating_means, {"user_id", "movie_id", "rating"}),
        (exams.exam_models_per_school, {"school_id", "hours_studied", "exam_score"}),
        (segments.segment_grid, {"annual_income", "spending_score"}),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, made_up_dir, job, columns
):
    plan = physical_plan(job(spark, made_up_dir))
    assert (
        set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1]))
        == columns
    )
    assert re.search(r"PushedFilters: \[\w", plan)


@pytest.mark.parametrize("method", METHODS)
def test_scoring_avoids_shuffle_when_partitioned_by_user(spark, made_up_dir, method):
    matrix = RatingMatrix.from_log(
        ratings.read_rating_log(spark, made_up_dir).repartition(8, "user_id")
    )
    assert "Exchange" not in physical_plan(
        fit_recommender(method, matrix).recommend(matrix)
    )


def test_top_k_limit_is_applied_before_shuffle(spark, made_up_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(ratings.similar_movies(spark, made_up_dir)),
    )


def test_density_labelling_does_not_shuffle_points(spark, made_up_dir):
    plan = physical_plan(segments.density_cluster_sizes(spark, made_up_dir))
    assert not re.search("SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian", plan)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("recommend_profiles_svd", 0),
        ("evaluate_user_based", 1),
        ("nearest_users", 0),
        ("merge_shopper_segments", 0),
        ("train_exam_models_from_files", 2),
        ("exam_score_histogram", 0),
        ("segment_count_sweep", 0),
        ("density_radius_sweep", 4),
        ("stream_movie_similarity", 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, name, n_rows):
    assert get_folder_jobs()[name](spark, empty_dir).count() == n_rows
    assert not spark.sparkContext._jsc.getPersistentRDDs()
