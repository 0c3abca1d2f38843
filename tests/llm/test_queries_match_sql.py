"""Tests that corpus jobs match their reference SQL, where it exists, and have scalable plans."""

import re

import duckdb
import pytest

from settlebook.llm import queries
from tests.support import to_multiset, final_plan, read_job_sql


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_lines,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_job_sql(job))
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "job", [queries.benchmark_contamination, queries.token_round_trip]
)
def test_filtered_result_evaluates_udf_once_without_shuffle(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    plan = final_plan(result_df.filter(result_df[1] > 100))
    assert len(re.findall("ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan
