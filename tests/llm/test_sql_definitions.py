"""Tests that jobs expressible in SQL match their reference queries."""

import pytest

from tallyfit.llm import jobs, jobs_sql
from tests.llm.corpus import sample_dir
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.near_duplicate_documents])
def test_job_matches_reference_sql(spark, job):
    assert_matches_sql(
        job(spark, sample_dir()), sample_dir(), getattr(jobs_sql, job.__name__.upper())
    )
