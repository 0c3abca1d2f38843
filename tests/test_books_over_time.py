"""Tests for the ledger and reconciliation history, using hand-computed cases and skewed ids."""

import random
from datetime import date

from settlebook.operators.ledger import build_daily_settlement_ledger
from settlebook.queries.reconciliation import reconciliation_history
from tests.support import (
    SKEW_CONF,
    assert_matches_sql,
    at,
    configured,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    settlements,
    read_job_sql,
    txn,
    write_tables,
)

DAY = 86_400


def test_ledger_carries_balance_forward_and_counts_only_outstanding_items(spark):
    txns = [txn("split"), txn("prepaid", 2 * DAY, 30), txn("failed", 0, 7, "FAILED")]
    payments = [
        make_payment("1", "split", None, 60),
        make_payment("2", "split", 3 * DAY, 40),
        make_payment("3", "split", DAY, 40, "FAILED"),
        make_payment("4", "prepaid", DAY, 30),
        make_payment("5", "failed", 3 * DAY, 7),
        make_payment("6", "unknown", 9 * DAY),
    ]
    ledger_df = build_daily_settlement_ledger(
        make_transactions_df(spark, txns), settlements(spark, payments)
    )
    assert sorted(ledger_df.drop("bank").collect()) == [
        (date(2024, 1, 7), 0, 100, 60, 40, 1, 40),
        (date(2024, 1, 8), 40, 0, 30, 10, 1, 40),
        (date(2024, 1, 9), 10, 30, 0, 40, 1, 40),
        (date(2024, 1, 10), 40, 0, 47, -7, 0, 0),
    ]


def test_history_opens_new_periods_on_corrections_and_supports_as_of_reads(
    spark, tmp_path
):
    txns = [
        txn("t", status="PENDING", received_at=at(1)),
        txn("t", received_at=at(2)),
        txn("t", received_at=at(3)),
        txn("t", amount=90, received_at=at(5)),
        txn("other", amount=90, received_at=at(7)),
    ]
    payments = [
        make_payment("p", "t", amount=90, received_at=at(4)),
        make_payment("p", "other", amount=90, status="FAILED", received_at=at(6)),
    ]
    data_dir = write_tables(tmp_path / "data", raw_txns=txns, raw_payments=payments)
    assert sorted(reconciliation_history(spark, data_dir, str(tmp_path)).collect()) == [
        ("other", at(7), None, "Status Conflict"),
        ("t", at(1), at(2), "Pending — No Record"),
        ("t", at(2), at(4), "Missing Payment"),
        ("t", at(4), at(5), "Amount Mismatch"),
        ("t", at(5), at(6), "Valid"),
        ("t", at(6), None, "Missing Payment"),
    ]
    snapshot_df = reconciliation_history(
        spark, "no longer there", str(tmp_path), known_at=at(5)
    )
    assert collect_as_dict(snapshot_df, "transaction_id", "reconciliation_status") == {
        "t": "Valid"
    }


def test_history_matches_sql_for_ids_with_many_corrections_in_both_feeds(
    spark, tmp_path
):
    rng = random.Random(0)
    statuses = ["SUCCESS", "SUCCESS", "FAILED", "PENDING", None]

    def make_random_version():
        amount = rng.choice([*[100] * 8, "100.004", 90, None])
        received_at = at(rng.randrange(300))
        return {
            "amount": amount,
            "status": rng.choice(statuses),
            "received_at": received_at,
        }

    txns = [txn(rng.choice("aaabc"), **make_random_version()) for _ in range(400)]
    referenced_ids = rng.choices([*"aabcd", None], k=400)
    payments = [
        make_payment(rng.choice("11234"), transaction_id, **make_random_version())
        for transaction_id in referenced_ids
    ]
    data_dir = write_tables(tmp_path, raw_txns=txns, raw_payments=payments)
    with configured(spark, SKEW_CONF):
        history_df = reconciliation_history(spark, data_dir)
    assert_matches_sql(history_df, data_dir, read_job_sql(reconciliation_history))
