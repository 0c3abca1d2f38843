"""DuckDB reference queries for the results of ``streams`` after all input is processed."""

from settlebook.queries.shared_sql import (
    CONFLICTS,
    FAILURE_RATE,
    FAILURE_COUNT,
    PROCESSING_SECONDS,
    IS_FAILED,
    IS_SUCCESS,
    MATCHED_PAIRS,
    DUPLICATE_TRANSACTIONS,
    VALID_STATUSES,
    sum_amount,
    record_class,
    records,
    seconds,
)

STREAM_CLEAN_INGEST = f"""
WITH sorted_out AS (
    SELECT *,
           CASE WHEN transaction_id IS NULL THEN 'null_id'
                WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount'
                WHEN coalesce(status, '') NOT IN {VALID_STATUSES} THEN 'bad_status'
                WHEN row_number() OVER content > 1 THEN 'repeat'
                ELSE 'accepted' END AS outcome
    FROM raw_txns
    WINDOW content AS (
        PARTITION BY transaction_id, user_id, sender_upi, receiver_upi, amount, currency, status,
                     upi_app, bank, category, created_at, device_type, city))
SELECT created_at::DATE AS txn_date, outcome, count(*) AS row_count,
       sum(amount)::DECIMAL(28,4) AS total_amount
FROM sorted_out GROUP BY ALL"""

STREAM_DUPLICATE_FLAGS = f"""
SELECT transaction_id, user_id, amount, created_at, before_id AS prev_txn,
       {seconds("before_at", "created_at")}::DECIMAL(9,6) AS seconds_apart
FROM {DUPLICATE_TRANSACTIONS}"""

STREAM_HOURLY_FAILURE_RATES = f"""
SELECT date_trunc('hour', created_at) AS hour_start, bank, count(*) AS total, {FAILURE_COUNT} AS failed,
       {FAILURE_RATE} AS failure_rate_pct, {sum_amount("amount", IS_FAILED)} AS failed_volume_inr
FROM gateway_txns GROUP BY ALL"""

_PAYMENTS_WITHIN_HOUR = f"""(
    SELECT payment_id, transaction_id, processed_amount, payment_status
    FROM {MATCHED_PAIRS} WHERE abs({PROCESSING_SECONDS}) <= 3600)"""

STREAM_RECONCILIATION = f"""
SELECT transaction_id, payment_id, created_at,
       coalesce(amount - processed_amount, amount) AS variance,
       {record_class()} AS reconciliation_status
FROM {records(payments=_PAYMENTS_WITHIN_HOUR)}"""

STREAM_STATUS_CONFLICT_ALERTS = f"""
SELECT payment_id, transaction_id, user_id, amount, upi_app, bank, created_at, processed_at,
       'CRITICAL: Status Conflict' AS alert_level
FROM {CONFLICTS}"""

STREAM_SETTLEMENT_TIMEOUTS = f"""
SELECT transaction_id, amount, upi_app, bank, created_at,
       created_at + INTERVAL 60 SECOND AS deadline
FROM gateway_txns ANTI JOIN (FROM {MATCHED_PAIRS} WHERE {PROCESSING_SECONDS} <= 60) USING (transaction_id)
WHERE {IS_SUCCESS}"""
