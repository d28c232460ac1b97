"""Test CLI commands in a fresh Spark application, with no previously planned queries or cached data."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import read_records


@pytest.mark.parametrize("viewers", ["requests", "pick"])
def test_svd_recommendations_for_new_users(sample_dir, tmp_path, viewers):
    title = next(
        movie["title"] for movie in read_records(sample_dir, "movies") if movie["title"]
    )
    profile_args = (
        [f"{sample_dir}/profile_requests.parquet"]
        if viewers == "requests"
        else [title, "5"]
    )
    input_args = [
        "--log",
        f"{sample_dir}/movie_ratings.parquet",
        "--catalogue",
        f"{sample_dir}/movies.parquet",
    ]
    command = [
        "recommend",
        *input_args,
        "--method",
        "svd",
        f"--{viewers}",
        *profile_args,
        "--output",
        tmp_path,
    ]
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "tallyfit", *command, "--master", "local[4]"],
        cwd=repo_root,
        check=True,
    )
    (output_path,) = (tmp_path / "recommendations").iterdir()
    assert set(pq.read_table(output_path)["rec_rank"].to_pylist()) == set(range(1, 11))
