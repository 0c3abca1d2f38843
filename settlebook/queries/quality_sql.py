"""DuckDB SQL equivalents of the ``quality`` queries."""

from settlebook.queries.shared_sql import VALID_STATUSES, rounded_divide, count_where

_BOTH_FEEDS = """(
    SELECT 'transactions' AS tbl, transaction_id AS record_id, status FROM raw_txns
    UNION ALL SELECT 'payments', payment_id, payment_status FROM raw_payments)"""
_IS_CLEAN = f"status IN {VALID_STATUSES} AND amount > 0 AND transaction_id IS NOT NULL"

CHECK_PRIMARY_KEYS = f"""
SELECT tbl, record_id AS key_value, if(record_id IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM {_BOTH_FEEDS} GROUP BY tbl, record_id HAVING record_id IS NULL OR row_count > 1"""

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"SELECT transaction_id, received_at, '{name}' AS column_name"
    f" FROM raw_txns WHERE {name} IS NULL"
    for name in ("user_id", "amount", "created_at")
)

CHECK_STATUS_DOMAIN = (
    f"SELECT * FROM {_BOTH_FEEDS} WHERE status NOT IN {VALID_STATUSES}"
)

CHECK_FOREIGN_KEY = """
SELECT * EXCLUDE (received_at)
FROM raw_payments
ANTI JOIN gateway_txns USING (transaction_id)
ANTI JOIN raw_txns USING (transaction_id)
WHERE transaction_id IS NOT NULL"""

CHECK_TYPE_BOUNDS = """
WITH feeds AS (
    SELECT 'transactions' AS tbl, transaction_id AS record_id, * FROM raw_txns
    UNION ALL BY NAME SELECT 'payments' AS tbl, payment_id AS record_id, * FROM raw_payments)
SELECT tbl, record_id, column_name, length(content)::INTEGER AS text_length
FROM feeds UNPIVOT (content FOR column_name IN (
    transaction_id, user_id, sender_upi, receiver_upi, currency, status, upi_app, bank, category,
    device_type, city, payment_id, payment_status))
WHERE length(content) > CASE
    WHEN column_name = 'currency' THEN 3
    WHEN column_name IN ('status', 'payment_status', 'device_type') THEN 20
    WHEN column_name IN ('sender_upi', 'receiver_upi') THEN 100
    ELSE 50 END
UNION ALL
SELECT tbl, record_id, column_name, NULL
FROM feeds UNPIVOT (content FOR column_name IN (amount, processed_amount))
WHERE abs(content) >= 9999999999.995"""

RAW_RECORD_COUNT = "SELECT count(*) AS total_raw_records FROM raw_txns"

NULL_AUDIT = r"""
SELECT count(*) - count(COLUMNS('^(transaction_id|user_id|amount|status|created_at)$')) AS "null_\1"
FROM raw_txns"""

STATUS_DISTRIBUTION = "SELECT status, count(*) AS count FROM raw_txns GROUP BY ALL"

AMOUNT_SANITY = f"""
SELECT {count_where("amount <= 0")} AS invalid_amounts,
       min(amount) AS min_amount, max(amount) AS max_amount,
       {rounded_divide("sum(amount)", "count(amount)", 17, 2)} AS avg_amount
FROM raw_txns"""

DUPLICATE_IDS = """
SELECT * FROM (SELECT transaction_id, count(*) AS dup_count FROM raw_txns GROUP BY ALL)
WHERE dup_count >= 2"""

CLEAN_TRANSACTIONS = f"""
SELECT * EXCLUDE (received_at) REPLACE (round(amount, 2)::DECIMAL(17,2) AS amount)
FROM raw_txns WHERE {_IS_CLEAN}"""

CLEAN_STATUS_DISTRIBUTION = f"""
SELECT status, count(*) AS count FROM raw_txns WHERE {_IS_CLEAN} GROUP BY ALL"""

QUALITY_SUMMARY = f"""
SELECT count(*) AS total_raw, {count_where(_IS_CLEAN)} AS total_clean,
       total_raw - total_clean AS records_excluded, {count_where("amount <= 0")} AS zero_neg_amounts,
       total_raw - count(status) AS null_statuses
FROM raw_txns"""

AUDIT_AND_CLEAN_TRANSACTIONS = QUALITY_SUMMARY
