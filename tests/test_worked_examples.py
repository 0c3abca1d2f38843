"""Test reports against hand-calculated results for a small payments dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from settlebook.cli import discover_jobs
from settlebook.operators.constraints import apply_defaults
from settlebook.schema import TRANSACTIONS
from tests.support import (
    at,
    to_multiset,
    column,
    make_transactions_df,
    make_payment,
    txn,
    write_tables,
)

MORNING = datetime(2025, 1, 30, 9)
LATER = datetime(2025, 1, 30, 9, 30)
FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2025, 1, 1)
OVERFLOW_AMOUNT = 10**10


def make_charge(transaction_id, user_id, created_at, amount, status, *dimension_values):
    dimensions = dict(
        zip(["upi_app", "bank", "city", "category", "receiver_upi"], dimension_values)
    )
    return txn(transaction_id, created_at, amount, status, user_id, **dimensions)


INPUT_TABLES = {
    "gateway_txns": [
        make_charge("valid", "x", 0, 100, "SUCCESS", "A", "N", "P", "food", "shop"),
        make_charge("repeat", "x", 60, 100, "FAILED", "A", "N", "P", "food", "shop"),
        make_charge("missing", "y", 1000, 250, "SUCCESS", "B", "N", "Q", "fuel"),
        make_charge("short", "y", 2000, 80, "SUCCESS", "B", "S", "Q", "food"),
        make_charge("conflict", "z", 3000, 40, "SUCCESS", "A", "S", None, "fuel"),
        make_charge("pending", "z", MORNING, 30, "PENDING", "B", "S", "P", None),
        make_charge("failed", "w", LATER, 10, "FAILED", "B", "S", "P", "food", "stall"),
    ],
    "payments": [
        make_payment("1", "valid", 10),
        make_payment("2", "short", 2040, 78),
        make_payment("3", "conflict", 3070, 40, "FAILED"),
        make_payment("4", None),
    ],
    "raw_txns": [
        txn("k", amount="10.005"),
        txn("k", amount=0, status="FAILED"),
        txn(None, None, None, None, None),
        txn("m", amount=OVERFLOW_AMOUNT, status=" success ", currency="RUPEE"),
    ],
    "raw_payments": [
        make_payment("late", "missing", amount=250),
        make_payment("1", "valid", amount=1, status="Done"),
        make_payment(None, "nowhere", amount=OVERFLOW_AMOUNT),
    ],
}

# Restrict large results to the rows and columns listed in EXPECTED.
RESULT_SELECTORS = {
    "transactions_table": lambda df: df.select(
        "transaction_id", "amount", "unconverted"
    ),
    "failure_cube": lambda df: df.filter("rolled_up IN (3, 13, 15)"),
    "app_failure_drilldown": lambda df: df.filter("dimension = 'bank'"),
    "top_failure_segments": lambda df: df.filter("dimension IN ('city', 'hour')"),
}

EXPECTED = {
    "transactions_table": [
        ("k", 10.01, None),
        ("k", 0, None),
        (None, None, None),
        ("m", None, "amount: 10000000000.0000"),
    ],
    "payments_table": [
        ("late", "missing", 250, "SUCCESS", at(10), None),
        ("1", "valid", 1, "Done", at(10), None),
        (
            None,
            "nowhere",
            None,
            "SUCCESS",
            at(10),
            "processed_amount: 10000000000.0000",
        ),
    ],
    "load_row_counts": [("transactions", 7), ("payments", 4)],
    "check_primary_keys": [
        ("transactions", "k", "repeated_key", 2),
        ("transactions", None, "null_key", 1),
        ("payments", None, "null_key", 1),
    ],
    "check_required_columns": [
        (None, None, name) for name in ("user_id", "amount", "created_at")
    ],
    "check_status_domain": [
        ("transactions", "m", " success "),
        ("payments", "1", "Done"),
    ],
    "check_foreign_key": [(None, "nowhere", OVERFLOW_AMOUNT, "SUCCESS", at(10))],
    "check_type_bounds": [
        ("transactions", "m", "amount", None),
        ("transactions", "m", "currency", 5),
        ("payments", None, "processed_amount", None),
    ],
    "null_audit": [(1, 1, 1, 1, 1)],
    "status_distribution": [("SUCCESS", 1), ("FAILED", 1), (None, 1), (" success ", 1)],
    "amount_sanity": [(1, 0, OVERFLOW_AMOUNT, 3333333336.67)],
    "clean_status_distribution": [("SUCCESS", 1)],
    "quality_summary": [(4, 1, 3, 1, 1)],
    "missing_payments": [
        ("missing", "y", 250, "SUCCESS", "B", "N", at(1000), "Missing Payment")
    ],
    "missing_payment_count": [(1,)],
    "failed_transactions": [
        ("repeat", "x", 100, "A", "N", "P", at(60), 12),
        ("failed", "w", 10, "B", "S", "P", LATER, 9),
    ],
    "failure_rate_overall": [(7, 2, 4, 1, 28.57)],
    "failure_rate_by_app": [("A", 3, 1, 33.33), ("B", 4, 1, 25)],
    "failure_rate_by_bank": [("N", 3, 1, 33.33), ("S", 4, 1, 25)],
    "failure_rate_by_city": [
        ("P", 4, 2, 50, 240),
        ("Q", 2, 0, 0, 330),
        (None, 1, 0, 0, 40),
    ],
    "failure_rate_by_category": [
        ("food", 4, 2, 50, 180),
        ("fuel", 2, 0, 0, 290),
        (None, 1, 0, 0, None),
    ],
    "amount_mismatches": [
        ("short", "y", 80, 78, 2, "SUCCESS", "SUCCESS", "B", "S", at(2000))
    ],
    "mismatch_totals": [(1, 2)],
    "suspected_duplicate_count": [(1,)],
    # User order by recency: w, z, x, y; by frequency: w, x, y, z; by spend: z, x, y, w.
    "rfm_segments": [
        ("New User", 2, 1.5, 100, 75),
        ("Loyal User", 1, 2, 40, 0),
        ("At Risk", 1, 2, 330, 0),
    ],
    "dataset_overview": [
        (
            7,
            4,
            57.1,
            2,
            28.6,
            1,
            14.3,
            610,
            date(2024, 1, 7),
            date(2025, 1, 30),
            4,
            2,
            2,
        )
    ],
    "failed_volume": [(2, 110)],
    "missing_payment_exposure": [(1, 250)],
    "processing_time_overall": [(40, 70)],
    "anomaly_share": [(14.29, 85.71)],
    "exposure_summary": [
        ("Missing Payments", 1, 250),
        ("Amount Mismatches", 1, 2),
        ("Status Conflicts", 1, None),
        ("Suspected Duplicates", 1, None),
        ("Total", 4, 252),
    ],
    "findings_report": [(2, 110, 1, 250, 1, 2, 1, 40, 70, 14.29, 85.71)],
    "top_failure_segments": [
        ("city", 1, "P", 4, 2, 50),
        ("city", 2, "Q", 2, 0, 0),
        ("city", 3, None, 1, 0, 0),
        ("hour", 1, "09", 2, 1, 50),
        ("hour", 2, "12", 5, 1, 20),
    ],
    "bank_sla_scorecard": [
        ("N", FIRST_MONTH, 3, 33.33, 1, 1, 100, 0, 10, 1),
        ("S", FIRST_MONTH, 2, 0, 0, 2, 0, 1, 70, 2),
        ("S", LAST_MONTH, 2, 50, 0, 0, None, 0, None, 1),
    ],
    "manual_review_queue": [
        ("N", 1, "missing", "Missing Payment", 250),
        ("S", 1, "conflict", "Status Conflict", 40),
        ("S", 2, "short", "Amount Mismatch", 2),
    ],
    "open_item_ageing": [
        ("N", "SUCCESS", "91+", 1, 250, at(1000)),
        ("S", "PENDING", "0-7", 1, 30, MORNING),
    ],
    "late_settlement_restatement": [
        ("Valid", 1, 2, 100, 350),
        ("Missing Payment", 1, 0, 250, 0),
        ("Amount Mismatch", 1, 1, 80, 80),
        ("Failed Transaction", 2, 2, 110, 110),
        ("Pending — No Record", 1, 1, 30, 30),
        ("Status Conflict", 1, 1, 40, 40),
    ],
    "retry_rate_by_delay": [
        ("SUCCESS", "Normal", 1, 1, 100),
        ("SUCCESS", "Moderate Delay", 1, 0, 0),
        ("SUCCESS", "High Delay", 1, 0, 0),
        ("SUCCESS", "No Settlement Time", 1, 0, 0),
        ("FAILED", "No Settlement Time", 2, 0, 0),
        ("PENDING", "No Settlement Time", 1, 0, 0),
    ],
    "monthly_trend": [
        (FIRST_MONTH, 5, 20, 470, 3, 3, None),
        (LAST_MONTH, 2, 50, None, 2, 1, -3),
    ],
    "failure_cube": [
        (3, "A", "N", None, None, 2, 1, 50, 100),
        (3, "A", "S", None, None, 1, 0, 0, None),
        (3, "B", "N", None, None, 1, 0, 0, None),
        (3, "B", "S", None, None, 3, 1, 33.33, 10),
        (13, None, None, "P", None, 4, 2, 50, 110),
        (13, None, None, "Q", None, 2, 0, 0, None),
        (13, None, None, None, None, 1, 0, 0, None),
        (15, None, None, None, None, 7, 2, 28.57, 110),
    ],
    "app_failure_drilldown": [
        ("A", "bank", "N", 2, 1, 1, 0, 1),
        ("B", "bank", "N", 1, 0, 2, 1, -0.5),
        ("A", "bank", "S", 1, 0, 3, 1, -0.33),
        ("B", "bank", "S", 3, 1, 1, 0, 1),
    ],
    "peak_hour_bank_failures": [
        ("N", "other", 3, 1, 33.33, 0),
        ("S", "other", 2, 0, 0, 0),
        ("S", "morning", 2, 1, 50, 50),
    ],
    "frequent_failing_receivers": [("shop", 1, 2), ("stall", 1, 2)],
}


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("book"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, book_dir, name):
    result_df = discover_jobs()[name](spark, book_dir)
    expected_rows = [
        [Decimal(str(v)) if type(v) is float else v for v in row]
        for row in EXPECTED[name]
    ]
    assert to_multiset(
        RESULT_SELECTORS[name](result_df) if name in RESULT_SELECTORS else result_df
    ) == to_multiset(expected_rows)


def test_default_currency_is_applied_only_when_column_is_missing(spark):
    input_df = make_transactions_df(spark, [txn("a", currency=None)])
    assert column(apply_defaults(input_df, TRANSACTIONS), "currency") == [None]
    assert column(
        apply_defaults(input_df.drop("currency"), TRANSACTIONS), "currency"
    ) == ["INR"]
