"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from settlebook.cli import discover_jobs
from tests.support import configured, final_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, conf):
        yield lambda name: final_plan(discover_jobs()[name](spark, sample_dir))


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


def test_failure_rate_prunes_columns_and_uses_partial_aggregation(plan_of):
    plan = plan_of("failure_rate_by_bank")
    assert columns_read(plan) == [["bank", "status"]]
    assert "partial_count" in plan


def test_reconciliation_summary_scans_each_table_once_and_prunes_columns(plan_of):
    assert columns_read(plan_of("reconciliation_summary")) == [
        ["amount", "status", "transaction_id"],
        ["payment_status", "processed_amount", "transaction_id"],
    ]


def test_status_filters_are_pushed_down_to_both_scans(plan_of):
    plan = plan_of("status_conflicts")
    assert "EqualTo(status,SUCCESS)" in plan
    assert "EqualTo(payment_status,FAILED)" in plan


@pytest.mark.parametrize(
    "name", ["quality_summary", "top_failure_segments", "failure_cube"]
)
def test_multi_metric_jobs_use_single_scan(plan_of, name):
    assert len(columns_read(plan_of(name))) == 1


def test_review_queue_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("manual_review_queue"))


def test_csv_parsing_splits_lines_once_without_shuffle(plan_of):
    plan = plan_of("parse_transaction_csv")
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "amount_mismatches",
        "check_foreign_key",
        "duplicate_charge_clusters",
        "duplicate_pairs",
        "infer_csv_schemas",
        "missing_payments",
        "net_settlement_balance",
        "reconciliation_report",
        "rfm_user_scores",
        "suspected_duplicates",
    ],
)
def test_row_level_reports_stay_distributed_and_in_the_jvm(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|Arrow", plan_of(name)
    )


def test_findings_report_scans_each_table_once(plan_of):
    assert len(columns_read(plan_of("findings_report"))) == 2
