"""Tests for matching payments that have no transaction id, against a brute-force reference."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from settlebook.queries.operations import match_unreferenced_payments
from tests.support import (
    SKEW_CONF,
    to_multiset,
    configured,
    make_payment,
    txn,
    write_tables,
)


def greedy_match_reference(data_dir):
    payments = pq.read_table(f"{data_dir}/payments.parquet").to_pylist()
    referenced_ids = {row["transaction_id"] for row in payments}
    unpaid_by_amount = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/gateway_txns.parquet").to_pylist():
        if row["status"] == "SUCCESS" and row["transaction_id"] not in referenced_ids:
            unpaid_by_amount[row["amount"]].append(row)
    candidates = []
    for payment in payments:
        if payment["transaction_id"] is None and payment["processed_at"]:
            for row in unpaid_by_amount[payment["processed_amount"]]:
                delay = payment["processed_at"] - row["created_at"]
                candidates.append(
                    (delay, payment["payment_id"], row["transaction_id"], row["amount"])
                )
    matched_payment_ids = set()
    matched_txn_ids = set()
    for delay, payment_id, transaction_id, amount in sorted(candidates):
        both_unmatched = (
            payment_id not in matched_payment_ids
            and transaction_id not in matched_txn_ids
        )
        if both_unmatched and 0 <= delay.total_seconds() < 300:
            matched_payment_ids.add(payment_id)
            matched_txn_ids.add(transaction_id)
            delay_s = Decimal(delay // timedelta(microseconds=1)).scaleb(-6)
            yield payment_id, transaction_id, amount, delay_s


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_matches_reference_on_full_tables(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert to_multiset(match_unreferenced_payments(spark, data_dir)) == to_multiset(
        greedy_match_reference(data_dir)
    )


@pytest.mark.parametrize(
    ("instants", "settings"), [(3, SKEW_CONF), (40, {}), (900, SKEW_CONF)]
)
def test_matches_reference_on_skewed_amounts_with_many_ties(
    spark, tmp_path, instants, settings
):
    rng = random.Random(instants)

    def sample_time_and_amount():
        return rng.randrange(instants) * 50, rng.choice([1, 1, 1, 2])

    data_dir = write_tables(
        tmp_path,
        gateway_txns=[txn(f"t{n}", *sample_time_and_amount()) for n in range(400)],
        payments=[
            make_payment(f"p{n}", None, *sample_time_and_amount()) for n in range(400)
        ],
    )
    expected = to_multiset(greedy_match_reference(data_dir))
    assert len(expected) > 100
    with configured(spark, settings):
        assert to_multiset(match_unreferenced_payments(spark, data_dir)) == expected
