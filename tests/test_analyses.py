"""Edge case tests for the failure, trend and user analyses, and sort order tests for reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from settlebook.cli import discover_jobs
from settlebook.operators import cohorts, failures, trends, users
from tests.support import (
    to_multiset,
    column,
    make_transactions_df,
    collect_as_dict,
    txn,
)

DAY = 86_400


def make_daily_txns(day_offset, total_count, failed_count, bank="b"):
    statuses = ["FAILED"] * failed_count + ["SUCCESS"] * (total_count - failed_count)
    return [
        txn(f"{bank}{day_offset}-{n}", day_offset * DAY, status=status, bank=bank)
        for n, status in enumerate(statuses)
    ]


def test_peak_hour_ranges_are_inclusive(spark):
    txns_df = make_transactions_df(
        spark, [txn(str(hour), datetime(2024, 1, 1, hour)) for hour in range(24)]
    )
    segments = collect_as_dict(
        failures.failure_rate_by_hour(txns_df), "hour_of_day", "time_segment"
    )
    assert (
        "".join(segments[hour][0] for hour in range(24)) == "OOOOOOOMMMMOAAAOOOOEEEEO"
    )


def test_sunday_is_day_zero_with_padded_name(spark):
    row = failures.failure_rate_by_weekday(
        make_transactions_df(spark, [txn("t", datetime(2024, 1, 7))])
    ).first()
    assert (row.day_name, row.dow_number) == ("Sunday   ", 0)


def test_amount_bands_include_lower_bound_and_sort_ascending(spark):
    amounts = [50_000, None, 1_000, -5, 999.99, 10_000, 5_000]
    txns_df = make_transactions_df(
        spark, [txn(str(n), amount=amount) for n, amount in enumerate(amounts)]
    )
    bands_df = failures.failure_by_amount_band(txns_df).select(
        "amount_bucket", "total_txns"
    )
    assert bands_df.collect() == [
        ("< ₹1,000", 2),
        ("₹1,000 – ₹5,000", 1),
        ("₹5,000 – ₹10,000", 1),
        ("₹10,000 – ₹50,000", 1),
        ("> ₹50,000", 2),
    ]


def test_daily_trend_skips_dates_without_transactions(spark):
    row = trends.daily_trend(
        make_transactions_df(
            spark, make_daily_txns(0, 2, 0) + make_daily_txns(19, 5, 0)
        )
    ).collect()[1]
    assert (row.rolling_7d_avg_txns, row.prev_day_txns, row.day_over_day_change) == (
        3.5,
        2,
        3,
    )


def test_rolling_failure_rate_weights_days_equally(spark):
    rates_df = trends.rolling_failure_rate(
        make_transactions_df(spark, make_daily_txns(0, 1, 1) + make_daily_txns(1, 9, 0))
    )
    assert column(rates_df, "rolling_7d_fail_rate") == [100, 50]


def test_spike_of_exactly_three_sigma_is_flagged_if_baseline_is_recent(spark):
    recent_baseline = make_daily_txns(0, 10, 1) + make_daily_txns(28, 1, 1)
    stale_baseline = make_daily_txns(0, 10, 1, "old") + make_daily_txns(29, 1, 1, "old")
    zero_baseline = make_daily_txns(0, 10, 0, "flawless") + make_daily_txns(
        1, 5, 5, "flawless"
    )
    spikes_df = trends.failure_spike_days(
        make_transactions_df(spark, recent_baseline + stale_baseline + zero_baseline)
    )
    assert spikes_df.collect() == [("b", date(2024, 2, 4), 1, 1, 0.1, 3.0)]


@pytest.mark.parametrize(("wrap", "offsets"), [(True, [0, 1]), (False, [0, 1, 13])])
def test_cohort_offsets_wrap_only_when_enabled(spark, wrap, offsets):
    months = [datetime(2024, 1, 31), datetime(2024, 2, 1), datetime(2025, 2, 1)]
    retention_df = cohorts.cohort_retention(
        make_transactions_df(spark, [txn(str(m), m) for m in months]), wrap
    )
    assert collect_as_dict(
        retention_df, "months_since_first", "active_users"
    ) == dict.fromkeys(offsets, 1)


def test_larger_quintiles_come_first_and_users_without_spend_rank_last(spark):
    txns = [txn(user, amount=n, user_id=user) for n, user in enumerate("bcdefg")]
    txns.append(txn("a", status="FAILED", user_id="a"))
    scores_df = users.rfm_user_scores(
        make_transactions_df(spark, txns), datetime(2025, 1, 1)
    ).orderBy("user_id")
    assert column(scores_df, "monetary_score") == [5, 1, 1, 2, 2, 3, 4]
    assert column(scores_df, "frequency_score") == [1, 1, 2, 2, 3, 4, 5]


def test_users_linked_by_hot_handle_or_transitively_form_one_component(spark):
    hot_handle_txns = [
        txn(str(n), user_id=f"u{n}", sender_upi="shared") for n in range(20_000)
    ]
    user_handles = [
        ("u7", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "y"),
        ("a", ""),
        ("alone", ""),
    ]
    chained_txns = [
        txn(user + handle, user_id=user, sender_upi=handle)
        for user, handle in user_handles
    ]
    groups_df = users.linked_user_accounts(
        make_transactions_df(spark, hot_handle_txns + chained_txns)
    ).drop("user_id")
    assert to_multiset(groups_df) == {("a", 20_002, 20_005): 20_002, ("alone", 1, 1): 1}


def test_recency_is_relative_to_current_time_by_default(spark):
    created_at = datetime(2020, 1, 1)
    recency_days = (
        users.user_metrics(make_transactions_df(spark, [txn("t", created_at)]))
        .first()
        .recency_days
    )
    assert abs(recency_days - (datetime.now() - created_at).days) <= 1


def descending_key(col_name):
    return lambda row: Decimal("-Infinity") if row[col_name] is None else -row[col_name]


SORT_KEYS = {
    "amount_mismatches": lambda row: -abs(row.variance),
    "cohort_retention": lambda row: (row.cohort_month, row.months_since_first),
    "daily_trend": lambda row: row.txn_date,
    "duplicate_ids": descending_key("dup_count"),
    "duplicate_pairs": lambda row: (row.user_id, row.amount),
    "failed_transactions": lambda row: row.created_at,
    "failure_rate_by_app": descending_key("failure_rate_pct"),
    "failure_rate_by_bank": descending_key("failure_rate_pct"),
    "failure_rate_by_category": descending_key("failure_rate_pct"),
    "failure_rate_by_city": descending_key("failure_rate_pct"),
    "failure_rate_by_hour": descending_key("failed_count"),
    "failure_rate_by_weekday": lambda row: row.dow_number,
    "missing_payments": descending_key("amount"),
    "processing_delays": descending_key("processing_seconds"),
    "processing_time_by_app": descending_key("avg_processing_sec"),
    "reconciliation_report": lambda row: (row.reconciliation_status, row.created_at),
    "reconciliation_summary": descending_key("record_count"),
    "rfm_segments": descending_key("avg_spend_inr"),
    "rolling_failure_rate": lambda row: row.txn_date,
    "status_conflicts": descending_key("amount"),
    "status_distribution": descending_key("count"),
    "suspected_duplicates": lambda row: (row.user_id, row.created_at),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_have_expected_sort_order(spark, sample_dir, name):
    keys = [
        SORT_KEYS[name](row)
        for row in discover_jobs()[name](spark, sample_dir).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)
