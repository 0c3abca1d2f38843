"""DuckDB reference queries for the results of ``reconciliation``."""

from settlebook.queries.loading_sql import LOADED_PAYMENTS, LOADED_TRANSACTIONS
from settlebook.queries.quality_sql import CLEAN_TRANSACTIONS
from settlebook.queries.shared_sql import (
    CONFLICTS,
    PROCESSING_SECONDS,
    MISMATCHES,
    UNSETTLED_TRANSACTIONS,
    MATCHED_PAIRS,
    RECORDS,
    class_totals,
    sum_amount,
    percentage,
    rounded_divide,
    record_class,
    records,
)

_VERBOSE_RECORD_CLASS = record_class(
    "Pending — No Payment Record", "Status Conflict — Txn Success / Payment Failed"
)

RECONCILIATION_REPORT = f"""
SELECT transaction_id, user_id, amount AS txn_amount, processed_amount,
       coalesce(amount - processed_amount, amount) AS variance, status AS txn_status,
       payment_status, upi_app, bank, city, created_at, processed_at,
       {_VERBOSE_RECORD_CLASS} AS reconciliation_status
FROM {RECORDS}"""

RECONCILIATION_SUMMARY = f"""
SELECT *, {percentage("record_count", "sum(record_count) OVER ()")} AS pct_of_total
FROM ({class_totals(RECORDS)})"""

RECONCILIATION_RUN = RECONCILIATION_SUMMARY

RECONCILIATION_COMPACT = f"""
SELECT transaction_id, user_id, amount AS txn_amount, processed_amount, status AS txn_status,
       payment_status, {record_class(pending="Valid")} AS reconciliation_status
FROM {RECORDS}"""

MISSING_PAYMENTS = f"""
SELECT transaction_id, user_id, amount, status AS txn_status, upi_app, bank, created_at,
       'Missing Payment' AS issue_type
FROM {UNSETTLED_TRANSACTIONS}"""

MISSING_PAYMENT_COUNT = (
    f"SELECT count(*) AS missing_payment_count FROM {UNSETTLED_TRANSACTIONS}"
)

AMOUNT_MISMATCHES = f"""
SELECT transaction_id, user_id, amount AS transaction_amount, processed_amount,
       amount - processed_amount AS variance, status AS txn_status, payment_status, upi_app, bank,
       created_at
FROM {MISMATCHES}"""

MISMATCH_TOTALS = f"""
SELECT count(*) AS mismatch_count, {sum_amount("abs(amount - processed_amount)")} AS total_variance_inr
FROM {MISMATCHES}"""

STATUS_CONFLICTS = f"""
SELECT transaction_id, user_id, amount, status AS txn_status, payment_status, upi_app, bank,
       created_at, processed_at, 'CRITICAL: Status Conflict' AS alert_level
FROM {CONFLICTS}"""

PROCESSING_DELAYS = f"""
SELECT transaction_id, user_id, amount, created_at, processed_at,
       round(gap, 2)::DECIMAL(18,2) AS processing_seconds,
       if(gap > 30, if(gap > 60, 'High Delay', 'Moderate Delay'), 'Normal') AS delay_category,
       upi_app, bank
FROM (SELECT *, {PROCESSING_SECONDS} AS gap FROM {MATCHED_PAIRS})"""

PROCESSING_TIME_BY_APP = f"""
SELECT upi_app, {rounded_divide("sum(gap)", "count(gap)", 18, 2)} AS avg_processing_sec,
       count(*) AS payment_count
FROM (SELECT *, {PROCESSING_SECONDS} AS gap FROM {MATCHED_PAIRS}) GROUP BY ALL"""

_ROUNDED_FEED = """(
    SELECT payment_id, transaction_id, round(processed_amount, 2) AS processed_amount,
           payment_status
    FROM raw_payments)"""
_WITH_LATE_PAYMENTS = f"""(
    SELECT * EXCLUDE (processed_at) FROM payments
    UNION ALL
    SELECT DISTINCT * FROM {_ROUNDED_FEED} ANTI JOIN payments USING (payment_id)
    WHERE payment_id IS NOT NULL)"""

LATE_SETTLEMENT_RESTATEMENT = f"""
SELECT reconciliation_status,
       coalesce(earlier.record_count, 0) AS records_before,
       coalesce(later.record_count, 0) AS records_after,
       coalesce(earlier.total_amount_inr, 0) AS amount_before_inr,
       coalesce(later.total_amount_inr, 0) AS amount_after_inr
FROM ({class_totals(RECORDS)}) AS earlier
FULL JOIN ({class_totals(records(payments=_WITH_LATE_PAYMENTS))}) AS later
USING (reconciliation_status)"""

TWO_WAY_FEED_RECONCILIATION = f"""
SELECT if(status IS NULL, 'Unmatched Payment', {record_class()}) AS reconciliation_status,
       count(*) AS record_count, {sum_amount("amount")} AS txn_amount_inr,
       {sum_amount("processed_amount")} AS processed_amount_inr
FROM {records(f"({CLEAN_TRANSACTIONS})", _ROUNDED_FEED, "FULL")} GROUP BY ALL"""

DAILY_RECONCILIATION_MART = f"""
SELECT created_at::DATE AS txn_date, upi_app, bank, {record_class()} AS reconciliation_status,
       count(*) AS record_count, count(DISTINCT transaction_id) AS txn_count,
       {sum_amount("amount")} AS txn_amount_inr,
       {sum_amount("coalesce(processed_amount, 0)")} AS processed_amount_inr,
       {sum_amount("amount - coalesce(processed_amount, 0)")} AS variance_inr
FROM {RECORDS} GROUP BY ALL"""

CSV_TO_REPORTS_RUN = class_totals(records(LOADED_TRANSACTIONS, LOADED_PAYMENTS))


def _records_before(cutoff_date: str) -> str:
    return records(
        f"(FROM gateway_txns WHERE created_at < DATE '{cutoff_date}')",
        f"(FROM payments WHERE processed_at < DATE '{cutoff_date}')",
    )


INCREMENTAL_RECONCILIATION = f"""
SELECT 1 AS run_no, * FROM ({class_totals(_records_before("2024-12-01"))})
UNION ALL SELECT 2, * FROM ({class_totals(_records_before("2025-01-01"))})
UNION ALL SELECT 3, * FROM ({class_totals(RECORDS)})"""

RECONCILIATION_HISTORY = """
WITH charges AS (
    SELECT transaction_id, received_at, status, round(amount, 2) AS charged FROM raw_txns
    WHERE transaction_id IS NOT NULL AND received_at IS NOT NULL AND amount > 0
      AND status IN ('SUCCESS', 'FAILED', 'PENDING')
), settlements AS (
    SELECT transaction_id, payment_id, payment_status, round(processed_amount, 2) AS paid,
           received_at AS since,
           lead(received_at, 1, TIMESTAMP 'infinity') OVER (
               PARTITION BY payment_id
               ORDER BY received_at, payment_status NULLS FIRST, paid NULLS FIRST,
                        transaction_id NULLS FIRST) AS until
    FROM raw_payments WHERE payment_id IS NOT NULL AND received_at IS NOT NULL
), moments AS (
    SELECT transaction_id, received_at AS moment FROM charges
    UNION SELECT transaction_id, since FROM settlements
    UNION SELECT transaction_id, until FROM settlements WHERE isfinite(until)
), standing AS (
    SELECT transaction_id, moment, status, charged FROM moments JOIN charges USING (transaction_id)
    WHERE received_at <= moment
    QUALIFY row_number() OVER (PARTITION BY transaction_id, moment
                               ORDER BY received_at DESC, status DESC, charged DESC) = 1
), classes AS (
    SELECT standing.transaction_id, moment,
           CASE WHEN status = 'SUCCESS' AND count(payment_id) = 0 THEN 'Missing Payment'
                WHEN bool_or(paid <> charged) THEN 'Amount Mismatch'
                WHEN status = 'FAILED' THEN 'Failed Transaction'
                WHEN status = 'PENDING' AND bool_or(payment_status IS NULL)
                    THEN 'Pending — No Record'
                WHEN status = 'SUCCESS' AND bool_or(payment_status = 'FAILED')
                    THEN 'Status Conflict'
                ELSE 'Valid' END AS class
    FROM standing LEFT JOIN settlements
      ON settlements.transaction_id = standing.transaction_id AND since <= moment AND moment < until
    GROUP BY standing.transaction_id, moment, status
), turns AS (
    FROM classes
    QUALIFY class IS DISTINCT FROM lag(class) OVER (PARTITION BY transaction_id ORDER BY moment))
SELECT transaction_id, moment AS valid_from,
       lead(moment) OVER (PARTITION BY transaction_id ORDER BY moment) AS valid_to,
       class AS reconciliation_status
FROM turns"""
