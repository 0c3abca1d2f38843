"""Tests for reconciliation classification rules and reports, using hand-computed cases."""

from datetime import datetime
from decimal import Decimal

from settlebook.operators import feeds, reconcile, service_levels, worklists
from settlebook.operators.records import inner_join_payments, build_settlement_records
from tests.support import (
    to_multiset,
    column,
    make_df,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    rupees,
    settlements,
    txn,
)

PENDING = "Pending — No Payment Record"
CONFLICT = "Status Conflict — Txn Success / Payment Failed"

# For a transaction of 100.00: (status, payments, classification per record, variance per record).
CASES = [
    ("SUCCESS", [(100, "SUCCESS")], "Valid", 0),
    ("SUCCESS", [], "Missing Payment", 100),
    ("SUCCESS", [(100.01, "SUCCESS")], "Amount Mismatch", -0.01),
    ("SUCCESS", [(100, "FAILED")], CONFLICT, 0),
    ("SUCCESS", [(90, "FAILED")], "Amount Mismatch", 10),
    ("SUCCESS", [(None, "SUCCESS")], "Valid", 100),
    ("SUCCESS", [(None, None)], "Valid", 100),
    ("SUCCESS", [(100, "PENDING")], "Valid", 0),
    ("SUCCESS", [(50, "SUCCESS"), (50, "SUCCESS")], "Amount Mismatch", 50),
    ("FAILED", [], "Failed Transaction", 100),
    ("FAILED", [(0, "FAILED")], "Amount Mismatch", 100),
    ("FAILED", [(100, "SUCCESS")], "Failed Transaction", 0),
    ("PENDING", [], PENDING, 100),
    ("PENDING", [(100, None)], PENDING, 0),
    ("PENDING", [(100, "FAILED")], "Valid", 0),
    (None, [], "Valid", 100),
]


def make_reconciliation_inputs(spark, cases):
    txns = [txn(str(n), status=case[0]) for n, case in enumerate(cases)]
    payments = [
        make_payment(f"{n}-{k}", str(n), amount=amount, status=status)
        for n, case in enumerate(cases)
        for k, (amount, status) in enumerate(case[1])
    ]
    return make_transactions_df(spark, txns), settlements(spark, payments)


def pairs_with_gaps(spark, delays):
    payments = [make_payment(str(n), "t", delay) for n, delay in enumerate(delays)]
    return inner_join_payments(
        make_transactions_df(spark, [txn("t")]), settlements(spark, payments)
    )


def test_records_are_classified_by_first_matching_rule(spark):
    report_df = reconcile.reconciliation_report(
        build_settlement_records(*make_reconciliation_inputs(spark, CASES))
    )
    assert to_multiset(
        report_df.select("transaction_id", "reconciliation_status", "variance")
    ) == to_multiset(
        (str(n), label, rupees(variance))
        for n, (_, payments, label, variance) in enumerate(CASES)
        for _ in payments or [None]
    )


def test_compact_report_has_no_pending_status(spark):
    input_dfs = make_reconciliation_inputs(
        spark, [("PENDING", []), ("SUCCESS", [(100, "FAILED")])]
    )
    report_df = reconcile.build_compact_reconciliation(
        build_settlement_records(*input_dfs)
    )
    statuses = collect_as_dict(report_df, "transaction_id", "reconciliation_status")
    assert statuses == {"0": "Valid", "1": "Status Conflict"}


def test_status_conflicts_include_records_classified_as_mismatches(spark):
    conflicts_df = reconcile.status_conflicts(
        inner_join_payments(*make_reconciliation_inputs(spark, CASES))
    )
    assert sorted(column(conflicts_df, "transaction_id")) == ["3", "4"]


def test_delays_are_categorised_before_rounding(spark):
    delays_df = reconcile.processing_delays(
        pairs_with_gaps(spark, [-1, 30, 30.001, 60.001, None])
    )
    assert to_multiset(
        delays_df.select("processing_seconds", "delay_category")
    ) == to_multiset(
        [
            (-1, "Normal"),
            (30, "Normal"),
            (30, "Moderate Delay"),
            (60, "High Delay"),
            (None, "Normal"),
        ]
    )


def test_payments_with_null_timestamps_are_counted_but_not_averaged(spark):
    row = reconcile.processing_time_by_app(
        pairs_with_gaps(spark, [10, 20, None])
    ).first()
    assert (row.avg_processing_sec, row.payment_count) == (15, 3)


def test_split_payments_net_to_zero_but_partial_and_not_due_payments_do_not(spark):
    half_payment = (50, "SUCCESS")
    full_payment = (100, "SUCCESS")
    cases = [
        ("SUCCESS", [half_payment, half_payment]),
        ("SUCCESS", [half_payment]),
        ("FAILED", [full_payment]),
    ]
    balances_df = worklists.net_settlement_balance(
        *make_reconciliation_inputs(spark, cases)
    )
    assert collect_as_dict(balances_df, "transaction_id", "balance_inr") == {
        "1": 50,
        "2": -100,
    }


def test_mismatch_attribution_reports_net_leakage_per_cause(spark):
    payments_by_cause = {
        "split_settlement": [(60, "SUCCESS"), (40, "SUCCESS")],
        "declined": [(0, "FAILED")],
        "rounding": [(100.02, "SUCCESS")],
        "fee_deduction": [(98, "SUCCESS")],
        "refund": [(35, "SUCCESS")],
        "overpayment": [(200, "SUCCESS")],
    }
    input_dfs = make_reconciliation_inputs(
        spark, [("SUCCESS", payments) for payments in payments_by_cause.values()]
    )
    totals_df = worklists.mismatch_cause_attribution(
        worklists.mismatch_causes(*input_dfs)
    )
    expected_leakage = dict(
        zip(payments_by_cause, [0, 0, Decimal("-0.02"), 2, 65, -100])
    )
    assert collect_as_dict(totals_df, "cause", "leakage_inr") == expected_leakage


def test_leakage_uses_only_successful_payments_and_counts_once_per_transaction(spark):
    half_payment = (50, "SUCCESS")
    cases = [
        (
            "SUCCESS",
            [half_payment] * 3,
            [("overpayment", -50), ("overpayment", 0), ("overpayment", 0)],
        ),
        ("SUCCESS", [(0, "FAILED"), (100, "SUCCESS")], [("declined", 0)]),
        (
            "SUCCESS",
            [(50, "FAILED"), half_payment],
            [("declined", 0), ("incomplete_split", 50)],
        ),
        ("FAILED", [(40, "FAILED")], [("declined", 0)]),
        ("FAILED", [(40, "SUCCESS")], [("not_due", -40)]),
        ("SUCCESS", [(98, "PENDING"), (97, None)], [("unconfirmed", 0)] * 2),
        ("SUCCESS", [(100, "SUCCESS"), half_payment], [("overpayment", -50)]),
    ]
    input_dfs = make_reconciliation_inputs(spark, cases)
    causes_df = worklists.mismatch_causes(*input_dfs)
    expected = [(str(n), *row) for n, (_, _, rows) in enumerate(cases) for row in rows]
    assert to_multiset(
        causes_df.select("transaction_id", "cause", "leakage")
    ) == to_multiset(expected)
    totals = worklists.mismatch_cause_attribution(causes_df).groupBy()
    assert to_multiset(
        totals.sum("mismatch_count", "total_variance_inr")
    ) == to_multiset(reconcile.mismatch_totals(inner_join_payments(*input_dfs)))


def test_outage_spans_midnight_and_ends_at_empty_or_partially_settled_hour(spark):
    hours = [(1, 23), (2, 0), (2, 2), (2, 3), (2, 3)]
    txns = [
        txn(str(n), datetime(2024, 5, day, hour, 30))
        for n, (day, hour) in enumerate(hours)
    ]
    outages_df = service_levels.settlement_outage_windows(
        make_transactions_df(spark, txns), settlements(spark, [make_payment("p", "4")])
    )
    assert to_multiset(outages_df) == to_multiset(
        [
            (datetime(2024, 5, 1, 23), datetime(2024, 5, 2, 1), 2, 2, 200),
            (datetime(2024, 5, 2, 2), datetime(2024, 5, 2, 3), 1, 1, 100),
        ]
    )


def test_id_duplicated_in_both_feeds_is_counted_without_join_explosion(spark):
    size = 100_000
    txns_df = make_df(spark, "raw_txns", [txn("t", amount=n + 1) for n in range(size)])
    payments_df = make_df(
        spark,
        "raw_payments",
        [make_payment("p", "t", amount=n + 1) for n in range(size)],
    )
    totals_df = feeds.reconcile_feeds_two_way(txns_df, payments_df)
    counts = collect_as_dict(totals_df, "reconciliation_status", "record_count")
    assert counts == {"Valid": size, "Amount Mismatch": size * size - size}
