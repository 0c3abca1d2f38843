"""DuckDB reference queries for ``duplicates``."""

from settlebook.queries.shared_sql import (
    PROCESSING_SECONDS,
    IS_DUPLICATE,
    IS_SUCCESS,
    DUPLICATE_TRANSACTIONS,
    SEQUENCED_TRANSACTIONS,
    percentage,
    rounded_divide,
    count_where,
    seconds,
)

SUSPECTED_DUPLICATES = f"""
SELECT transaction_id, user_id, amount, status, created_at, before_at AS prev_txn_time,
       round({seconds("before_at", "created_at")})::INTEGER AS seconds_apart,
       'Suspected Duplicate' AS flag
FROM {DUPLICATE_TRANSACTIONS}"""

SUSPECTED_DUPLICATE_COUNT = (
    f"SELECT count(*) AS suspected_duplicates FROM {DUPLICATE_TRANSACTIONS}"
)

DUPLICATE_PAIRS = f"""
WITH charges AS (SELECT transaction_id, created_at, user_id, amount FROM gateway_txns)
SELECT original_txn, duplicate_txn, user_id, amount, original_time, duplicate_time,
       {rounded_divide(seconds("original_time", "duplicate_time"), "60", 5, 2)} AS minutes_apart
FROM charges AS originals(original_txn, original_time)
NATURAL JOIN charges AS repeats(duplicate_txn, duplicate_time)
WHERE original_txn < duplicate_txn
  AND abs(epoch_us(duplicate_time) - epoch_us(original_time)) < 300000000"""

DUPLICATE_CHARGE_CLUSTERS = f"""
WITH numbered AS (
    SELECT *,
           {count_where(f"NOT {IS_DUPLICATE}")} OVER (
               PARTITION BY user_id, amount ORDER BY created_at, transaction_id) AS incident,
           {IS_SUCCESS} AND transaction_id IN (
               SELECT transaction_id FROM payments WHERE payment_status = 'SUCCESS') AS taken
    FROM {SEQUENCED_TRANSACTIONS})
SELECT first(transaction_id ORDER BY created_at, transaction_id) AS first_txn, user_id, amount,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS attempts,
       {count_where("taken")} AS charged,
       (amount * greatest(charged - 1, 0))::DECIMAL(28,2) AS double_charge_inr
FROM numbered GROUP BY user_id, amount, incident HAVING attempts > 1"""

RETRY_RATE_BY_DELAY = f"""
WITH graded AS (
    SELECT status AS txn_status,
           CASE WHEN processed_at IS NULL THEN 'No Settlement Time'
                WHEN {PROCESSING_SECONDS} <= 30 THEN 'Normal'
                WHEN {PROCESSING_SECONDS} <= 60 THEN 'Moderate Delay'
                ELSE 'High Delay' END AS delay_category,
           count(*) AS total,
           {count_where("after_at < created_at + INTERVAL 300 SECOND")} AS retried
    FROM {SEQUENCED_TRANSACTIONS}
    LEFT JOIN (SELECT transaction_id, min(processed_at) AS processed_at FROM payments GROUP BY ALL)
    USING (transaction_id)
    GROUP BY ALL)
SELECT *, {percentage("retried", "total")} AS retry_rate_pct FROM graded"""

IDEMPOTENCY_KEY_REPLAY = f"""
WITH RECURSIVE charges AS MATERIALIZED (FROM {SEQUENCED_TRANSACTIONS}), replay AS (
    SELECT transaction_id AS id, transaction_id AS accepted_txn, created_at AS accepted_at
    FROM charges WHERE NOT {IS_DUPLICATE}
    UNION ALL
    SELECT transaction_id,
           if(created_at < accepted_at + INTERVAL 300 SECOND, accepted_txn, transaction_id),
           if(created_at < accepted_at + INTERVAL 300 SECOND, accepted_at, created_at)
    FROM replay JOIN charges ON before_id = id WHERE {IS_DUPLICATE})
SELECT transaction_id, user_id, amount, status, created_at, accepted_txn,
       {seconds("accepted_at", "created_at")}::DECIMAL(9,6) AS seconds_after
FROM charges JOIN replay ON id = transaction_id WHERE accepted_txn <> id"""
