"""DuckDB SQL equivalents of the ``operations`` queries that have exact results."""

from settlebook.queries.shared_sql import (
    AS_OF,
    CONFLICTS,
    FAILURE_RATE,
    PROCESSING_SECONDS,
    IS_DUPLICATE,
    IS_SUCCESS,
    MISMATCHES,
    UNSETTLED_TRANSACTIONS,
    MATCHED_PAIRS,
    SEQUENCED_TRANSACTIONS,
    sum_amount,
    percentage,
    count_where,
    whole_days_between,
)


def _transaction_id_in(relation: str) -> str:
    return f"transaction_id IN (SELECT transaction_id FROM {relation})"


DAILY_ANOMALY_FLAGS = f"""
SELECT * FROM (
    SELECT transaction_id, created_at::DATE AS txn_date, user_id, amount,
           {_transaction_id_in(UNSETTLED_TRANSACTIONS)} AS missing_payment, {_transaction_id_in(MISMATCHES)} AS amount_mismatch,
           {_transaction_id_in(CONFLICTS)} AS status_conflict,
           {_transaction_id_in(f"{MATCHED_PAIRS} WHERE {PROCESSING_SECONDS} > 60")} AS high_delay, {IS_DUPLICATE} AS suspected_duplicate
    FROM {SEQUENCED_TRANSACTIONS})
WHERE missing_payment OR amount_mismatch OR status_conflict OR high_delay OR suspected_duplicate"""

MANUAL_REVIEW_QUEUE = f"""
WITH issues AS (
    SELECT 1 AS priority, 'Status Conflict' AS issue, amount AS at_risk, bank, created_at,
           transaction_id
    FROM {CONFLICTS}
    UNION ALL SELECT 2, 'Missing Payment', amount, bank, created_at, transaction_id FROM {UNSETTLED_TRANSACTIONS}
    UNION ALL
    SELECT 3, 'Amount Mismatch', abs(amount - processed_amount), bank, created_at, transaction_id
    FROM {MISMATCHES}
), cases AS (
    SELECT DISTINCT ON (transaction_id) * FROM issues ORDER BY priority, at_risk DESC)
SELECT bank,
       (row_number() OVER (
           PARTITION BY bank ORDER BY priority > 1, at_risk DESC, created_at, transaction_id)
       )::INTEGER AS queue_rank,
       transaction_id, issue, at_risk AS at_risk_inr
FROM cases QUALIFY queue_rank <= 100"""

NET_SETTLEMENT_BALANCE = f"""
WITH netted AS (
    SELECT transaction_id, status AS txn_status,
           if({IS_SUCCESS}, amount, 0)::DECIMAL(12,2) AS due_inr,
           count(payment_id) AS settlement_count,
           {sum_amount("coalesce(processed_amount, 0)")} AS settled_inr
    FROM gateway_txns
    LEFT JOIN (FROM payments WHERE payment_status = 'SUCCESS') USING (transaction_id)
    GROUP BY ALL)
SELECT *, (due_inr - settled_inr)::DECIMAL(28,2) AS balance_inr,
       if(balance_inr > 0, 'under_settled', 'over_settled') AS outcome
FROM netted WHERE due_inr <> settled_inr"""

OPEN_ITEM_AGEING = f"""
WITH items AS (
    SELECT *, {whole_days_between("created_at", AS_OF)} AS days
    FROM gateway_txns
    ANTI JOIN (FROM payments WHERE coalesce(processed_at < {AS_OF}, true)) USING (transaction_id)
    WHERE created_at < {AS_OF} AND status IN ('SUCCESS', 'PENDING'))
SELECT bank, status AS txn_status,
       CASE WHEN days > 90 THEN '91+' WHEN days > 30 THEN '31-90' WHEN days > 7 THEN '8-30'
            ELSE '0-7' END AS age_band,
       count(*) AS item_count, {sum_amount("amount")} AS open_amount_inr,
       min(created_at) AS oldest_created_at
FROM items GROUP BY ALL"""

MISMATCH_CAUSE_ATTRIBUTION = f"""
WITH netted AS (
    SELECT transaction_id, amount, status,
           if({IS_SUCCESS}, amount, 0)
               - sum(processed_amount) FILTER (payment_status = 'SUCCESS') AS lost,
           list(processed_amount) FILTER (payment_status IS DISTINCT FROM 'SUCCESS'
                                          AND processed_amount <> amount) AS stopped
    FROM {MATCHED_PAIRS} GROUP BY transaction_id, amount, status
), explained AS (
    SELECT transaction_id, lost,
           CASE WHEN status IS DISTINCT FROM 'SUCCESS' THEN 'not_due'
                WHEN lost = 0 THEN 'split_settlement'
                WHEN abs(lost) <= 0.5 THEN 'rounding'
                WHEN (lost < 0) = (amount >= 0) THEN 'overpayment'
                WHEN lost IN (list_sum(stopped), list_max(stopped)) THEN 'incomplete_split'
                WHEN abs(lost) * 100 <= abs(amount) * 3 THEN 'fee_deduction'
                ELSE 'refund' END AS finding
    FROM netted
), cases AS (
    SELECT CASE payment_status WHEN 'SUCCESS' THEN finding WHEN 'FAILED' THEN 'declined'
                               ELSE 'unconfirmed' END AS cause,
           count(*) AS payments, sum(abs(amount - processed_amount)) AS variance,
           any_value(if(payment_status = 'SUCCESS', lost, 0)) AS leaked
    FROM {MISMATCHES} JOIN explained USING (transaction_id) GROUP BY transaction_id, cause)
SELECT cause, sum(payments)::BIGINT AS mismatch_count, {sum_amount("variance")} AS total_variance_inr,
       {sum_amount("leaked")} AS leakage_inr,
       {percentage("sum(payments)", "sum(sum(payments)) OVER ()")} AS pct_of_mismatches
FROM cases GROUP BY cause"""

DAILY_SETTLEMENT_LEDGER = f"""
WITH bookings AS (
    SELECT bank, transaction_id, created_at::DATE AS booked_on, amount AS due, 0 AS settled
    FROM gateway_txns WHERE {IS_SUCCESS}
    UNION ALL
    SELECT bank, transaction_id, coalesce(processed_at, created_at)::DATE, 0, processed_amount
    FROM {MATCHED_PAIRS} WHERE payment_status = 'SUCCESS' AND processed_amount IS NOT NULL
), balances AS (
    SELECT days.bank, book_date, sum(due - settled) AS balance,
           sum(if(booked_on < book_date, due - settled, 0)) AS opening,
           sum(if(booked_on = book_date, due, 0)) AS due,
           sum(if(booked_on = book_date, settled, 0)) AS settled
    FROM (SELECT DISTINCT bank, booked_on AS book_date FROM bookings) AS days
    JOIN bookings ON bookings.bank IS NOT DISTINCT FROM days.bank AND booked_on <= book_date
    GROUP BY days.bank, book_date, transaction_id)
SELECT bank, book_date, {sum_amount("opening")} AS opening_inr, {sum_amount("due")} AS due_inr,
       {sum_amount("settled")} AS settled_inr, {sum_amount("balance")} AS closing_inr,
       {count_where("balance > 0")} AS open_txns, {sum_amount("greatest(balance, 0)")} AS open_inr
FROM balances GROUP BY bank, book_date"""

USER_DISPUTE_LOOKUP = f"""
SELECT user_id, transaction_id, created_at, receiver_upi, bank, amount, status AS txn_status,
       payment_id, processed_amount, payment_status, processed_at
FROM gateway_txns LEFT JOIN payments USING (transaction_id)
WHERE user_id IN (SELECT user_id FROM {UNSETTLED_TRANSACTIONS} ORDER BY amount DESC, transaction_id LIMIT 20)"""

BANK_SLA_SCORECARD = f"""
WITH outcomes AS (
    SELECT bank, date_trunc('month', created_at)::DATE AS month_start, count(*) AS total_txns,
           {FAILURE_RATE} AS failure_rate_pct, {count_where(_transaction_id_in(UNSETTLED_TRANSACTIONS))} AS missing_payments
    FROM gateway_txns GROUP BY 1, 2
), gaps AS (
    SELECT bank, date_trunc('month', created_at)::DATE AS month_start, {PROCESSING_SECONDS} AS gap
    FROM {MATCHED_PAIRS} WHERE processed_at IS NOT NULL
), timings AS (
    SELECT bank, month_start, count(*) AS timed, {count_where("gap <= 30")} AS prompt,
           {count_where("gap > 60")} AS slow,
           list(gap ORDER BY gap)[(95 * count(*) + 99) // 100] AS p95_seconds
    FROM gaps GROUP BY 1, 2)
SELECT outcomes.*, coalesce(timed, 0) AS timed_payments,
       {percentage("prompt", "timed")} AS within_sla_pct, coalesce(slow, 0) AS high_delays,
       p95_seconds,
       (rank() OVER (PARTITION BY outcomes.month_start ORDER BY failure_rate_pct DESC))::INTEGER
           AS failure_rank
FROM outcomes
LEFT JOIN timings ON timings.bank IS NOT DISTINCT FROM outcomes.bank
    AND timings.month_start = outcomes.month_start"""

SETTLEMENT_OUTAGE_WINDOWS = f"""
WITH bad AS (
    SELECT date_trunc('hour', created_at) AS opens, opens + INTERVAL 1 HOUR AS closes,
           count(*) AS successes, {count_where("lost")} AS missing, {sum_amount("amount", "lost")} AS risk
    FROM (SELECT *, {_transaction_id_in(UNSETTLED_TRANSACTIONS)} AS lost FROM gateway_txns WHERE {IS_SUCCESS})
    GROUP BY 1 HAVING missing > successes - missing
), runs AS (
    SELECT *, {count_where("opens NOT IN (SELECT closes FROM bad)")} OVER (ORDER BY opens) AS run
    FROM bad)
SELECT min(opens) AS window_start, max(closes) AS window_end,
       sum(successes)::BIGINT AS success_txns, sum(missing)::BIGINT AS missing_count,
       {sum_amount("risk")} AS amount_at_risk_inr
FROM runs GROUP BY run"""
