"""DuckDB reference queries for ``findings``."""

from settlebook.queries.duplicates_sql import SUSPECTED_DUPLICATE_COUNT
from settlebook.queries.reconciliation_sql import MISMATCH_TOTALS
from settlebook.queries.shared_sql import (
    CONFLICTS,
    PROCESSING_SECONDS,
    IS_FAILED,
    UNSETTLED_TRANSACTIONS,
    MATCHED_PAIRS,
    RECORDS,
    DUPLICATE_TRANSACTIONS,
    sum_amount,
    percentage,
    rounded_divide,
    record_class,
    count_where,
)


def _status_share(status: str) -> str:
    count_expr = count_where(f"status = '{status.upper()}'")
    return f"{count_expr} AS {status}_count, {percentage(count_expr, 'count(*)', 1)} AS {status}_pct"


DATASET_OVERVIEW = f"""
SELECT count(*) AS total_transactions,
       {_status_share("success")}, {_status_share("failed")}, {_status_share("pending")},
       {sum_amount("amount")} AS total_volume_inr,
       min(created_at)::DATE AS first_date, max(created_at)::DATE AS last_date,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT upi_app) AS unique_apps,
       count(DISTINCT bank) AS unique_banks
FROM gateway_txns"""

FAILED_VOLUME = f"""
SELECT count(*) AS failed_count, {sum_amount("amount")} AS failed_volume_inr
FROM gateway_txns WHERE {IS_FAILED}"""

MISSING_PAYMENT_EXPOSURE = f"""
SELECT count(*) AS missing_count, {sum_amount("amount")} AS amount_at_risk_inr FROM {UNSETTLED_TRANSACTIONS}"""

PROCESSING_TIME_OVERALL = f"""
SELECT {rounded_divide("sum(gap)", "count(gap)", 18, 2)} AS avg_processing_sec,
       round(max(gap), 2)::DECIMAL(18,2) AS max_processing_sec
FROM (SELECT {PROCESSING_SECONDS} AS gap FROM {MATCHED_PAIRS})"""

ANOMALY_SHARE = f"""
SELECT {percentage(count_where("is_valid"), "count(*)")} AS valid_pct,
       (100 - valid_pct)::DECIMAL(5,2) AS anomaly_pct
FROM (SELECT {record_class()} = 'Valid' AS is_valid FROM {RECORDS})"""

FINDINGS_REPORT = f"""
SELECT * FROM ({FAILED_VOLUME})
POSITIONAL JOIN ({MISSING_PAYMENT_EXPOSURE})
POSITIONAL JOIN ({MISMATCH_TOTALS})
POSITIONAL JOIN ({SUSPECTED_DUPLICATE_COUNT})
POSITIONAL JOIN ({PROCESSING_TIME_OVERALL})
POSITIONAL JOIN ({ANOMALY_SHARE})"""

EXPOSURE_SUMMARY = f"""
WITH issues(issue, issue_count, exposure_inr) AS (
    SELECT 'Missing Payments', missing_count, coalesce(amount_at_risk_inr, 0)
    FROM ({MISSING_PAYMENT_EXPOSURE})
    UNION ALL
    SELECT 'Amount Mismatches', mismatch_count, coalesce(total_variance_inr, 0)
    FROM ({MISMATCH_TOTALS})
    UNION ALL SELECT 'Status Conflicts', count(*), NULL FROM {CONFLICTS}
    UNION ALL SELECT 'Suspected Duplicates', count(*), NULL FROM {DUPLICATE_TRANSACTIONS})
SELECT * FROM issues
UNION ALL SELECT 'Total', sum(issue_count)::BIGINT, {sum_amount("exposure_inr")} FROM issues"""
