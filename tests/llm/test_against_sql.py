"""Parity tests for the text jobs that have an equivalent SQL query."""

import pytest

from forecourt.llm import queries, sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["url_verdicts", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert assert_matches_sql(job(spark, data_dir), statement, data_dir) > 0
