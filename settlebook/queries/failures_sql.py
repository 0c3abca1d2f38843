"""DuckDB reference queries for ``failures``."""

from settlebook.queries.shared_sql import (
    CONFLICTS,
    FAILURE_RATE,
    FAILURE_COUNT,
    IS_FAILED,
    IS_PENDING,
    IS_SUCCESS,
    sum_amount,
    percentage,
    rounded_divide,
    count_where,
)
from settlebook.queries.users_sql import COHORT_RETENTION, RFM_SEGMENTS


def _failure_rate_columns(
    total_alias: str = "total", failed_alias: str = "failed"
) -> str:
    return f"count(*) AS {total_alias}, {FAILURE_COUNT} AS {failed_alias}, {FAILURE_RATE} AS failure_rate_pct"


def _segments(*dimensions: str) -> str:
    with_hour = "(SELECT *, strftime(created_at, '%H') AS hour FROM gateway_txns)"
    subqueries = [
        f"SELECT *, '{name}' AS dimension, {name} AS segment FROM {with_hour}"
        for name in dimensions
    ]
    return f"({' UNION ALL '.join(subqueries)})"


FAILED_TRANSACTIONS = f"""
SELECT transaction_id, user_id, amount, upi_app, bank, city, created_at,
       hour(created_at)::INTEGER AS failure_hour
FROM gateway_txns WHERE {IS_FAILED}"""

FAILURE_RATE_OVERALL = f"""
SELECT count(*) AS total_transactions, {FAILURE_COUNT} AS failed_count,
       {count_where(IS_SUCCESS)} AS success_count, {count_where(IS_PENDING)} AS pending_count,
       {FAILURE_RATE} AS failure_rate_pct
FROM gateway_txns"""

FAILURE_RATE_BY_APP = (
    f"SELECT upi_app, {_failure_rate_columns()} FROM gateway_txns GROUP BY ALL"
)

FAILURE_RATE_BY_BANK = (
    f"SELECT bank, {_failure_rate_columns()} FROM gateway_txns GROUP BY ALL"
)

FAILURE_RATE_BY_CITY = f"""
SELECT city, {_failure_rate_columns()}, {sum_amount("amount")} AS total_volume_inr FROM gateway_txns GROUP BY ALL"""

FAILURE_RATE_BY_CATEGORY = f"""
SELECT category, count(*) AS total_txns, {FAILURE_COUNT} AS failed,
       {percentage(FAILURE_COUNT, "count(*)", 1)} AS failure_rate_pct,
       {sum_amount("amount", IS_SUCCESS)} AS successful_volume_inr
FROM gateway_txns GROUP BY ALL"""

FAILURE_RATE_BY_HOUR = f"""
SELECT hour(created_at)::INTEGER AS hour_of_day, {_failure_rate_columns("total_transactions", "failed_count")},
       coalesce(peak, 'Off-Peak') AS time_segment
FROM gateway_txns
LEFT JOIN (VALUES ('Morning Peak', 7, 10), ('Afternoon Peak', 12, 14), ('Evening Peak', 19, 22))
    AS peaks(peak, first_hour, last_hour) ON hour(created_at) BETWEEN first_hour AND last_hour
GROUP BY ALL"""

FAILURE_RATE_BY_WEEKDAY = f"""
SELECT rpad(dayname(created_at), 9, ' ') AS day_name, dayofweek(created_at)::INTEGER AS dow_number,
       {_failure_rate_columns()}
FROM gateway_txns GROUP BY ALL"""

FAILURE_BY_AMOUNT_BAND = f"""
WITH bands(amount_bucket, lowest) AS (VALUES
    ('< ₹1,000', -10000000000), ('₹1,000 – ₹5,000', 1000), ('₹5,000 – ₹10,000', 5000),
    ('₹10,000 – ₹50,000', 10000), ('> ₹50,000', 50000))
SELECT amount_bucket, {_failure_rate_columns("total_txns")}, {sum_amount("amount", IS_FAILED)} AS failed_volume_inr
FROM gateway_txns ASOF JOIN bands ON amount >= lowest GROUP BY ALL"""

TOP_FAILURE_SEGMENTS = f"""
SELECT dimension,
       (row_number() OVER (
           PARTITION BY dimension ORDER BY failure_rate_pct DESC, segment NULLS LAST))::INTEGER
           AS segment_rank,
       * EXCLUDE (dimension)
FROM (
    SELECT dimension, segment, {_failure_rate_columns()}
    FROM {_segments("upi_app", "bank", "city", "category", "hour")} GROUP BY ALL)
QUALIFY segment_rank <= 3"""

PEAK_HOUR_BANK_FAILURES = f"""
WITH rates AS (
    SELECT bank,
           CASE hour(created_at) // 2 WHEN 4 THEN 'morning' WHEN 10 THEN 'evening' ELSE 'other' END
               AS time_window,
           {_failure_rate_columns()}
    FROM gateway_txns GROUP BY ALL)
SELECT rates.*, (rates.failure_rate_pct - usual.failure_rate_pct)::DECIMAL(5,2) AS excess_points
FROM rates
LEFT JOIN rates AS usual
    ON usual.bank IS NOT DISTINCT FROM rates.bank AND usual.time_window = 'other'"""

APP_FAILURE_DRILLDOWN = f"""
WITH cells AS (
    SELECT upi_app, dimension, segment, count(*) AS total, {FAILURE_COUNT} AS failed
    FROM {_segments("bank", "device_type", "city", "category", "hour")} GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(total) OVER peers, 0)::BIGINT AS peer_total,
           coalesce(sum(failed) OVER peers, 0)::BIGINT AS peer_failed
    FROM cells
    WINDOW peers AS (
        PARTITION BY dimension, segment
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT *,
       {rounded_divide("failed * peer_total - total * peer_failed", "peer_total", 18, 2)}
           AS excess_failures
FROM compared"""

FAILURE_CUBE = f"""
SELECT grouping(upi_app, bank, city, category)::INTEGER AS rolled_up, upi_app, bank, city, category,
       {_failure_rate_columns()}, {sum_amount("amount", IS_FAILED)} AS failed_volume_inr
FROM gateway_txns GROUP BY CUBE (upi_app, bank, city, category) HAVING total > 0"""

FREQUENT_FAILING_RECEIVERS = f"""
SELECT receiver_upi, count(*) AS failed_estimate, (sum(count(*)) OVER ())::BIGINT AS all_failed
FROM gateway_txns WHERE {IS_FAILED} AND receiver_upi IS NOT NULL
GROUP BY receiver_upi QUALIFY failed_estimate >= 0.005 * all_failed"""

_DAILY_TOTALS = f"""(
    SELECT created_at::DATE AS txn_date, {_failure_rate_columns()}, {count_where(IS_SUCCESS)} AS successful,
           {sum_amount("amount", IS_SUCCESS)} AS successful_volume_inr,
           {percentage(FAILURE_COUNT, "count(*)", 12)} AS fine_rate
    FROM gateway_txns GROUP BY ALL)"""
_ROLLING_WEEK_WINDOW = "WINDOW week AS (ORDER BY txn_date ROWS 6 PRECEDING)"

DAILY_TREND = f"""
SELECT txn_date, total AS total_txns, successful, failed, successful_volume_inr,
       {rounded_divide("sum(total) OVER week", "count(*) OVER week", 20, 1)} AS rolling_7d_avg_txns,
       lag(total) OVER week AS prev_day_txns, total - lag(total) OVER week AS day_over_day_change
FROM {_DAILY_TOTALS} {_ROLLING_WEEK_WINDOW}"""

ROLLING_FAILURE_RATE = f"""
SELECT txn_date, total, failed, failure_rate_pct AS daily_fail_pct,
       {rounded_divide("sum(fine_rate) OVER week", "count(*) OVER week", 5, 2)} AS rolling_7d_fail_rate
FROM {_DAILY_TOTALS} {_ROLLING_WEEK_WINDOW}"""

MONTHLY_TREND = f"""
WITH dated AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM gateway_txns)
SELECT month_start, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct,
       {sum_amount("amount", IS_SUCCESS)} AS successful_volume_inr,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT if(first_month = month_start, user_id, NULL)) AS new_users,
       count(*) - lag(count(*)) OVER (ORDER BY month_start) AS month_over_month_change
FROM dated GROUP BY month_start"""

FAILURE_SPIKE_DAYS = f"""
WITH days AS (
    SELECT bank, created_at::DATE AS txn_date, count(*) AS total, {FAILURE_COUNT} AS failed
    FROM gateway_txns GROUP BY ALL
), compared AS (
    SELECT today.*, sum(past.total) AS n, sum(past.failed) AS f
    FROM days AS today
    JOIN days AS past ON past.bank IS NOT DISTINCT FROM today.bank
        AND today.txn_date - past.txn_date BETWEEN 1 AND 28
    GROUP BY ALL)
SELECT bank, txn_date, total, failed, f / n AS baseline_rate,
       (failed * n - total * f) / sqrt(total * f * (n - f)) AS z_score
FROM compared
WHERE f NOT IN (0, n) AND failed * n > total * f
  AND (failed * n - total * f) * (failed * n - total * f) >= 9 * total * f * (n - f)"""

FAILURE_ANALYSIS_RUN = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS row_count,
               coalesce(sum({control_expr}), 0)::BIGINT AS control_total FROM ({query})"""
    for report, query, control_expr in [
        ("failure_rate_by_hour", FAILURE_RATE_BY_HOUR, "total_transactions"),
        ("failure_rate_by_weekday", FAILURE_RATE_BY_WEEKDAY, "total"),
        ("failure_by_amount_band", FAILURE_BY_AMOUNT_BAND, "total_txns"),
        ("failure_rate_by_city", FAILURE_RATE_BY_CITY, "total"),
        ("failure_rate_by_category", FAILURE_RATE_BY_CATEGORY, "total_txns"),
        ("daily_trend", DAILY_TREND, "total_txns"),
        ("rolling_failure_rate", ROLLING_FAILURE_RATE, "total"),
        ("rfm_segments", RFM_SEGMENTS, "user_count"),
        ("status_conflicts", CONFLICTS, "1"),
        ("cohort_retention", COHORT_RETENTION, "active_users"),
    ]
)
