"""DuckDB reference queries for the exact results of ``users``."""

from settlebook.queries.shared_sql import (
    AS_OF,
    FAILURE_RATE,
    FAILURE_COUNT,
    IS_SUCCESS,
    sum_amount,
    percentage,
    rounded_divide,
    whole_days_between,
)

USER_METRICS = f"""
SELECT user_id, count(*) AS frequency, {sum_amount("amount", IS_SUCCESS)} AS monetary,
       max(created_at) AS last_txn_date, {whole_days_between("max(created_at)", AS_OF)} AS recency_days,
       {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS personal_fail_rate
FROM gateway_txns GROUP BY ALL"""


def _quintile(metric_col: str) -> str:
    return f"(ntile(5) OVER (ORDER BY {metric_col} NULLS LAST, user_id))::INTEGER"


RFM_USER_SCORES = f"""
SELECT *, 6 - recency_score + frequency_score + monetary_score AS rfm_total,
       CASE WHEN recency_score <= 2 AND least(frequency_score, monetary_score) >= 4 THEN 'Champion'
            WHEN recency_score <= 3 AND frequency_score >= 3 THEN 'Loyal User'
            WHEN recency_score <= 3 THEN 'New User'
            ELSE 'At Risk' END AS user_segment
FROM (
    SELECT *, {_quintile("recency_days")} AS recency_score,
           {_quintile("frequency")} AS frequency_score, {_quintile("monetary")} AS monetary_score
    FROM ({USER_METRICS}))"""

RFM_SEGMENTS = f"""
SELECT user_segment, count(*) AS user_count,
       {rounded_divide("sum(frequency)", "count(*)", 20, 1)} AS avg_transactions,
       {rounded_divide("sum(monetary)", "count(monetary)", 28, 2)} AS avg_spend_inr,
       {rounded_divide("sum(personal_fail_rate)", "count(*)", 5, 2)} AS avg_failure_rate_pct
FROM ({RFM_USER_SCORES}) GROUP BY ALL"""

_ACTIVITY = """(
    SELECT user_id,
           date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::TIMESTAMP
               AS cohort_month,
           date_diff('month', cohort_month, created_at)::INTEGER AS months
    FROM gateway_txns)"""

COHORT_RETENTION = f"""
SELECT cohort_month, months % 12 AS months_since_first, count(DISTINCT user_id) AS active_users
FROM {_ACTIVITY} GROUP BY ALL"""

APPROX_COHORT_RETENTION = f"""
SELECT cohort_month, months AS months_since_first, cohort_size, active_users,
       {percentage("active_users", "cohort_size")} AS retention_pct
FROM (
    SELECT cohort_month, months, count(DISTINCT user_id) AS active_users
    FROM {_ACTIVITY} GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM {_ACTIVITY} GROUP BY ALL)
USING (cohort_month)"""

LINKED_USER_ACCOUNTS = """
WITH RECURSIVE handles AS MATERIALIZED (
    SELECT DISTINCT user_id, sender_upi FROM gateway_txns WHERE sender_upi <> ''
), reachable AS (
    SELECT DISTINCT user_id, user_id AS other FROM gateway_txns
    UNION
    SELECT reachable.user_id, far.user_id
    FROM reachable
    JOIN handles AS near ON near.user_id = other
    JOIN handles AS far ON far.sender_upi = near.sender_upi)
SELECT user_id, group_id, count(*) OVER members AS group_users,
       (sum(txns) OVER members)::BIGINT AS group_txns
FROM (SELECT user_id, min(other) AS group_id FROM reachable GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS txns FROM gateway_txns GROUP BY ALL) USING (user_id)
WINDOW members AS (PARTITION BY group_id)"""
