"""Tests for duplicate detection, and for idempotency replay against a sequential reference."""

import random
from decimal import Decimal
from itertools import combinations
from unittest.mock import Mock

import pytest

from settlebook.operators import duplicates, idempotency
from settlebook.operators.idempotency import replay_idempotency_keys
from settlebook.scaling.skew import ROWS_PER_KEY_SETTING
from tests.support import (
    SKEW_CONF,
    to_multiset,
    configured,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    settlements,
    txn,
)


def test_duplicate_window_is_checked_before_rounding_gap(spark):
    txns_df = make_transactions_df(
        spark, [txn("a", 0), txn("b", 299.6), txn("c", 599.6)]
    )
    flagged_df = duplicates.suspected_duplicates(txns_df)
    assert collect_as_dict(flagged_df, "transaction_id", "seconds_apart") == {"b": 300}


def test_smaller_id_is_original_even_if_created_later(spark):
    pair = duplicates.duplicate_pairs(
        make_transactions_df(spark, [txn("b", 0), txn("a", 90)])
    ).first()
    assert (pair.original_txn, pair.minutes_apart) == ("a", Decimal("-1.50"))


def test_duplicate_pairs_require_distinct_ids_and_non_null_keys(spark):
    txns = [txn("a"), txn("a"), txn("b", 1), txn(None), txn("untimed", None)]
    txns += [txn("x", user_id=None), txn("y", user_id=None)]
    pairs_df = duplicates.duplicate_pairs(make_transactions_df(spark, txns)).select(
        "original_txn", "duplicate_txn"
    )
    assert pairs_df.collect() == [("a", "b")] * 2


def test_identical_rows_are_not_paired_with_each_other(spark):
    txns_df = make_transactions_df(spark, [txn("a")] * 200_000 + [txn("b", 1)])
    assert duplicates.duplicate_pairs(txns_df).count() == 200_000


def test_burst_split_across_tasks_emits_each_pair_once(spark):
    txn_ids = [f"{n:03}" for n in range(120)]
    burst_df = make_transactions_df(
        spark, [txn(txn_id, int(txn_id) - 60) for txn_id in txn_ids]
    )
    with configured(spark, SKEW_CONF):
        pairs_df = duplicates.duplicate_pairs(burst_df).select(
            "original_txn", "duplicate_txn"
        )
        assert to_multiset(pairs_df) == to_multiset(combinations(txn_ids, 2))


def test_cluster_can_exceed_window_and_counts_only_settled_attempts_as_charged(spark):
    txns = [txn("a", 0), txn("b", 299), txn("c", 598), txn("d", 897, status="FAILED")]
    payments = [
        make_payment("1", "a"),
        make_payment("2", "a"),
        make_payment("3", "c"),
        make_payment("4", "d"),
    ]
    clusters_df = duplicates.duplicate_charge_clusters(
        make_transactions_df(spark, txns), settlements(spark, payments)
    )
    actual_df = clusters_df.select(
        "first_txn", "attempts", "charged", "double_charge_inr"
    )
    assert actual_df.collect() == [("a", 4, 2, 100)]


def find_blocked_reference(txns, window_s):
    accepted_by_key, blocked = {}, []
    for row in sorted(txns, key=lambda row: (row["created_at"], row["transaction_id"])):
        key = row["user_id"], row["amount"]
        accepted = accepted_by_key.get(key)
        if (
            accepted
            and (row["created_at"] - accepted["created_at"]).total_seconds() < window_s
        ):
            blocked.append((row["transaction_id"], accepted["transaction_id"]))
        else:
            accepted_by_key[key] = row
    return blocked


def test_blocked_transaction_does_not_extend_idempotency_key_ttl(spark):
    blocked_df = replay_idempotency_keys(
        make_transactions_df(spark, [txn("a", 0), txn("b", 200), txn("c", 400)])
    )
    assert collect_as_dict(blocked_df, "transaction_id", "seconds_after") == {"b": 200}


@pytest.mark.parametrize("rows_per_task", [100, 500_000])
def test_long_chain_replay_matches_reference(spark, rows_per_task):
    rng = random.Random(rows_per_task)
    gaps_by_user = {
        "steady": [70],
        "dense": [0, 0, 0.000001, 1, 20, 150],
        "sparse": [150, 299, 299.999999],
        "broken": [0, 100, 200, 200, 200, 300, 5000],
    }
    txns = []
    for user, gaps in gaps_by_user.items():
        elapsed_s = 0
        for _ in range(700):
            elapsed_s += rng.choice(gaps)
            txns.append(txn(f"{rng.random():.12f}", elapsed_s, user_id=user))
    settings = {
        ROWS_PER_KEY_SETTING: rows_per_task,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    with configured(spark, settings):
        blocked_df = replay_idempotency_keys(make_transactions_df(spark, txns))
        actual = to_multiset(blocked_df.select("transaction_id", "accepted_txn"))
    assert actual == to_multiset(find_blocked_reference(txns, 300))


def test_burst_does_not_add_collapse_levels_to_long_chain_replay(spark, monkeypatch):
    collapse_spy = Mock(wraps=idempotency._collapse)
    monkeypatch.setattr(idempotency, "_collapse", collapse_spy)
    txns = [txn(f"steady {n}", 200 * n) for n in range(3_000)]
    txns += [txn(f"burst {n}", 1_000 + n / 1_000) for n in range(400)]
    with configured(spark, {ROWS_PER_KEY_SETTING: 400}):
        blocked_df = replay_idempotency_keys(make_transactions_df(spark, txns))
        actual = to_multiset(blocked_df.select("transaction_id", "accepted_txn"))
    assert actual == to_multiset(find_blocked_reference(txns, 300))
    assert collapse_spy.call_count == 1
