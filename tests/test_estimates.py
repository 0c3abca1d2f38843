"""Tests that sketch-based approximations stay within their documented error bounds."""

import math
from bisect import bisect_left
from collections import defaultdict

import pytest

from settlebook.operators.users import SCORE_METRICS
from settlebook.queries import operations, users
from settlebook.queries.shared_sql import PROCESSING_SECONDS, MATCHED_PAIRS
from settlebook.queries.users_sql import USER_METRICS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"SELECT upi_app, bank, {PROCESSING_SECONDS} AS gap FROM {MATCHED_PAIRS} WHERE gap NOT NULL ORDER BY gap"
    delays_by_group = defaultdict(list)
    for app, bank, delay in run_sql(data_dir, query)[1]:
        for group in [("upi_app", app), ("bank", bank), ("all", None)]:
            delays_by_group[group].append(float(delay))

    rows = operations.approx_delay_percentiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, len(delays)) for key, delays in delays_by_group.items()
    )
    for dimension, segment, count, *estimates in rows:
        sorted_delays = delays_by_group[dimension, segment]
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.001) * count))
            max_rank = min(count, math.ceil((quantile + 0.001) * count) + 1)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """
        SELECT created_at::DATE + back::INTEGER AS day, count(if(back = 0, 1, NULL)) AS txns,
               count(DISTINCT if(back = 0, user_id, NULL)), count(DISTINCT user_id),
               count(DISTINCT if(status = 'FAILED', user_id, NULL))
        FROM (SELECT *, unnest(range(30)) AS back FROM gateway_txns)
        GROUP BY day HAVING txns > 0 ORDER BY day""",
    )
    approx_rows = sorted(users.approx_active_users(spark, data_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_rfm_scores_are_monotonic_and_within_rank_error_bound(spark, data_dir):
    rows = users.approx_rfm_scores(spark, data_dir).collect()
    metrics_query = (
        f"SELECT user_id, frequency, monetary, recency_days FROM ({USER_METRICS})"
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        run_sql(data_dir, metrics_query)[1]
    )

    rank_tolerance = 0.01 * len(rows) + 1
    for score_col, metric_col in SCORE_METRICS.items():
        scored_values = sorted(
            (math.inf if r[metric_col] is None else r[metric_col], r[score_col])
            for r in rows
        )
        values = [value for value, _ in scored_values]
        scores = [score for _, score in scored_values]
        assert scores == sorted(scores)
        assert len(set(scored_values)) == len(set(values))
        for value, score in set(scored_values):
            rank = bisect_left(values, value)
            min_score, max_score = (
                1 + 5 * (rank + offset) // len(rows)
                for offset in (-rank_tolerance, rank_tolerance)
            )
            assert max(min_score, 1) <= score <= min(max_score, 5)
