"""Test streaming jobs with multi-file input, out-of-order rows and mid-batch failures."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfit.plans import exams, segments
from tallyfit.sources.tables import read_table
from tallyfit.storage import OutputFolder, Table
from tallyfit.streaming import final_tables_sql, ratings
from tallyfit.streaming.exams import stream_exam_model_refit, stream_exam_scoring
from tallyfit.streaming.segments import stream_segment_profile
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, run_sql, write


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def run_in_pieces(spark, tmp_path, output, monkeypatch):
    """Write a shuffled table as three files, running the job after each. The second run fails after its first write."""

    def run(job, source_name: str):
        static_tables = {
            name: build()
            for name, build in made_up.TABLE_BUILDERS.items()
            if name != source_name
        }
        data_dir = write(tmp_path / "data", **static_tables)
        rows = made_up.TABLE_BUILDERS[source_name]()
        original_write = Table._write
        source_dir = tmp_path / "data" / f"{source_name}.parquet"
        write_attempts = []
        source_dir.mkdir()

        def fail_in_second_batch(table, df, version, since):
            if version != 1:
                return original_write(table, df, version, since)
            write_attempts.append(table)
            if write_attempts[0] is table:
                original_write(table, df, version, since)
            raise OSError("stopped")

        for batch_id, row_indices in enumerate(
            np.array_split(np.random.default_rng(12).permutation(len(rows)), 3)
        ):
            pq.write_table(
                rows.take(row_indices), source_dir / f"part-{batch_id}.parquet"
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Table, "_write", fail_in_second_batch)
                    job(spark, data_dir, output.path)
            else:
                result_df = job(spark, data_dir, output.path)
        return result_df

    return run


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (ratings.stream_daily_movie_ratings, "movie_ratings"),
        (ratings.stream_movie_similarity, "movie_ratings"),
        (ratings.stream_profile_recommendations, "profile_requests"),
        (stream_exam_model_refit, "students"),
    ],
)
def test_final_table_matches_reference_sql(run_in_pieces, made_up_dir, job, streamed):
    assert_matches_sql(
        run_in_pieces(job, streamed),
        made_up_dir,
        getattr(final_tables_sql, job.__name__.upper()),
    )


def test_incremental_batch_writes_only_affected_movie_pairs(spark, tmp_path, output):
    (source_dir := tmp_path / "movie_ratings.parquet").mkdir()
    initial_ratings = [
        (user, user + offset, 1 + user % 5) for user in range(30) for offset in range(3)
    ]
    for batch_id, rows in enumerate([initial_ratings, [(10, 10, 5)]]):
        pq.write_table(
            made_up.make_rating_log(rows), source_dir / f"part-{batch_id}.parquet"
        )
        result_df = ratings.stream_movie_similarity(spark, str(tmp_path), output.path)
    assert_matches_sql(result_df, tmp_path, final_tables_sql.STREAM_MOVIE_SIMILARITY)
    written_df = output.table("similarity").written_in(1).select("movie_a", "movie_b")
    assert_same_rows(written_df, [(8, 10), (9, 10), (10, 10), (10, 11), (10, 12)])


def test_resumed_profile_stream_reuses_similarities_until_refreshed(
    spark, made_up_dir, output
):
    for refresh, expected_versions in [(False, [0]), (False, [0]), (True, [0, 1])]:
        ratings.stream_profile_recommendations(spark, made_up_dir, output.path, refresh)
        assert output.table("similarity").versions() == expected_versions


def test_every_rating_is_aggregated_or_quarantined(run_in_pieces, made_up_dir, output):
    cells_df = run_in_pieces(ratings.stream_rating_cells, "movie_ratings")
    assert_matches_sql(cells_df, made_up_dir, final_tables_sql.STREAM_RATING_CELLS)
    assert cells_df.toPandas().n_ratings.sum() + output.table(
        "quarantine"
    ).read().count() == len(made_up.movie_ratings())


def test_segment_assignment_uses_saved_scaler(
    spark, run_in_pieces, made_up_dir, output
):
    points_df = segments.read_shopper_points(spark, made_up_dir)
    segments.build_reference_model(points_df).save(output)
    profile_df = run_in_pieces(stream_segment_profile, "shoppers")
    assert_matches_sql(profile_df, made_up_dir, final_tables_sql.STREAM_SEGMENT_PROFILE)
    assert_same_rows(output.table("shoppers").read().drop("segment"), points_df)


def test_exam_scoring_deduplicates_requests(spark, run_in_pieces, made_up_dir, output):
    scores_df = run_in_pieces(stream_exam_scoring, "score_requests")
    assert_same_rows(
        scores_df,
        exams.score_and_save_requests(
            output.path, read_table(spark, made_up_dir, "score_requests")
        ),
    )
    request_ids = run_sql(made_up_dir, "SELECT DISTINCT request_id FROM score_requests")
    assert_same_rows(scores_df.select("request_id"), request_ids)
