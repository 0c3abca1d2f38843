"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from settlebook.queries import streams
from settlebook.schema import TRANSACTIONS
from settlebook.sources import commits
from settlebook.sources.commits import KeyedTable
from settlebook.sources.inputs import stream_table
from settlebook.streaming.conflicts import ConflictAlerts
from settlebook.streaming.history import HistoryTable
from settlebook.streaming.ingest import CsvIngest
from settlebook.streaming.settlement import SettlementTimeouts
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    column,
    append_to_tables,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    settlements,
    read_job_sql,
    stop,
    txn,
    write_tables,
)

YEAR = 365 * 86_400


def uncommit_last_batch(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the batch wrote its output."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_clean_ingest,
        streams.stream_duplicate_flags,
        streams.stream_hourly_failure_rates,
        streams.stream_reconciliation,
        streams.stream_settlement_timeouts,
        streams.stream_status_conflict_alerts,
    ],
)
def test_stream_matches_batch_after_reordering_compaction_and_replay(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(commits, "MERGED_AT_ONCE", 2)
    tables = generate_edge_case_tables(seed=2)
    num_batches = 3
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    for batch_id in range(num_batches):
        append_to_tables(
            landing_dir,
            **{name: rows[batch_id::num_batches] for name, rows in tables.items()},
        )
        result_df = job(spark, str(landing_dir), str(output_dir))
        if batch_id == 1:
            uncommit_last_batch(output_dir)
    assert_matches_sql(
        result_df, write_tables(tmp_path / "whole", **tables), read_job_sql(job)
    )


def test_history_lookup_filters_by_time_window_and_prunes_batches(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), TRANSACTIONS.ddl, ["user_id"], "created_at"
    )
    batches = [
        [txn("long ago", datetime(2023, 5, 1))],
        [
            txn("close", datetime(2023, 12, 31, 23, 59)),
            txn("too early", datetime(2023, 12, 31)),
        ],
        [txn("untimed", None), txn("of another user", None, user_id="other")],
        [txn("new", datetime(2024, 1, 1)), txn("new and untimed", None)],
    ]
    for batch_id, rows in enumerate(batches):
        added_batch = history.add(make_transactions_df(spark, rows), batch_id)
    nearby_df = history.near(added_batch, 60, before_batch=3)
    assert sorted(column(nearby_df, "transaction_id")) == ["close", "untimed"]
    assert not any("commit=0" in path for path in nearby_df.inputFiles())


def test_missing_payment_record_is_retracted_when_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    def run_reconciliation():
        result_df = streams.stream_reconciliation(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return collect_as_dict(result_df, "payment_id", "reconciliation_status")

    append_to_tables(
        tmp_path,
        gateway_txns=[txn("t")],
        payments=[make_payment("too late", "t", 3600.001)],
    )
    assert run_reconciliation() == {None: "Missing Payment"}
    append_to_tables(tmp_path, payments=[make_payment("p", "t", 3600)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", stop)
        run_reconciliation()
    assert run_reconciliation() == {"p": "Valid"}


def test_only_on_time_payment_prevents_or_clears_timeout_alert(spark, tmp_path):
    def ingest_and_get_alerts(**new_rows):
        append_to_tables(tmp_path, **new_rows)
        alerts_df = streams.stream_settlement_timeouts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return sorted(column(alerts_df, "transaction_id"))

    first_batch = {
        "gateway_txns": [txn("a"), txn("b")],
        "payments": [make_payment("0", "prepaid", -YEAR)],
    }
    assert ingest_and_get_alerts(**first_batch) == ["a", "b"]
    assert ingest_and_get_alerts(
        payments=[make_payment("1", "a", 60), make_payment("2", "b", 60.001)]
    ) == ["b"]
    assert ingest_and_get_alerts(gateway_txns=[txn("prepaid")]) == ["b"]


def test_each_late_payment_failure_raises_one_conflict_alert(spark, tmp_path):
    def ingest_and_get_alerts(**new_rows):
        append_to_tables(tmp_path, **new_rows)
        paths = str(tmp_path), str(tmp_path / "output")
        return sorted(
            column(streams.stream_status_conflict_alerts(spark, *paths), "payment_id")
        )

    def make_failed_payment(payment_id, transaction_id):
        return make_payment(payment_id, transaction_id, None, status="FAILED")

    assert (
        ingest_and_get_alerts(
            gateway_txns=[txn("t"), txn("declined", status="FAILED")], payments=[]
        )
        == []
    )
    assert ingest_and_get_alerts(
        payments=[
            make_failed_payment("1", "t"),
            make_failed_payment("expected", "declined"),
        ]
    ) == ["1"]
    assert ingest_and_get_alerts(payments=[make_failed_payment("2", "t")]) == ["1", "2"]
    assert ConflictAlerts(spark, str(tmp_path / "output")).waiting.versions().isEmpty()
    state_df = spark.read.format("statestore").load(str(tmp_path / "output/checkpoint"))
    assert state_df.count() == 2


def test_late_payments_are_evicted_and_unmatched_payments_are_written_once(
    spark, tmp_path
):
    job = SettlementTimeouts(spark, str(tmp_path))
    early_payments = [make_payment(f"p{n}", f"future{n}") for n in range(50)]
    batches = [
        ([txn("old")], early_payments),
        ([], [make_payment("late", "old", 3 * 86_400)]),
    ]
    batches += [([txn(f"future{n}", YEAR)], []) for n in range(3)]
    for batch_id, (transactions, payments) in enumerate(batches):
        job.process(
            job.prepare(
                make_transactions_df(spark, transactions), settlements(spark, payments)
            ),
            batch_id,
        )
    assert column(job.result(), "transaction_id") == ["old"]
    assert set(column(job.waiting.read(), "transaction_id")) == {
        f"future{n}" for n in range(3, 50)
    }
    assert job.waiting.versions().count() == 50


def test_extended_lookback_evicts_payment_arriving_many_batches_late(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("settlebook.streaming.settlement._LOOK_BACK", 1)
    monkeypatch.setattr(commits, "MERGED_AT_ONCE", 2)
    job = SettlementTimeouts(spark, str(tmp_path))
    waiting_counts = []
    for batch_id in range(5):
        payments_df = settlements(spark, [make_payment("p", "t0")] * (batch_id == 3))
        job.process(
            job.prepare(
                make_transactions_df(spark, [txn(f"t{batch_id}")]), payments_df
            ),
            batch_id,
        )
        waiting_counts.append(job.waiting.read().count())
    assert waiting_counts == [0, 0, 0, 1, 0]
    assert sorted(column(job.result(), "transaction_id")) == ["t1", "t2", "t3", "t4"]


def test_csv_files_are_ingested_exactly_once_regardless_of_mtime(spark, tmp_path):
    landing_dir = tmp_path / "transactions"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    # The truncated line ("t,u") is synthetic test data.
    valid_line = "t,u,,,1.005,SUCCESS,,,,2024-01-07 12:00:00,,"
    (landing_dir / "first one.csv").write_text(
        f"transaction_id,user_id\n{valid_line}\n\n{valid_line}\nt,u\n"
    )
    streams.ingest_csv_files(spark, str(tmp_path), str(output_dir))
    uncommit_last_batch(output_dir)
    (landing_dir / "second.csv").write_text("transaction_id,user_id\n")
    os.utime(landing_dir / "second.csv", (YEAR, YEAR))

    load_summary_df = streams.ingest_csv_files(spark, str(tmp_path), str(output_dir))
    assert to_multiset(load_summary_df.drop("total_amount")) == to_multiset(
        [("first one.csv", 2, 1, at(0), at(0)), ("second.csv", 0, 0, None, None)]
    )
    ingest_job = CsvIngest(spark, str(output_dir))
    assert column(ingest_job.transactions.read(), "currency") == ["INR", "INR"]
    assert ingest_job.quarantine.read().collect() == [
        ("first one.csv", "t,u", "bad_fields")
    ]


def test_running_query_alerts_on_new_files_without_leaking_session_config(
    spark, tmp_path
):
    append_to_tables(
        tmp_path,
        gateway_txns=[],
        payments=[make_payment("p", "t", None, status="FAILED")],
    )
    job = ConflictAlerts(spark, str(tmp_path / "output"))
    sources = [
        stream_table(spark, str(tmp_path), name)
        for name in ("gateway_txns", "payments")
    ]
    query = job.start(*sources, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
        append_to_tables(tmp_path, gateway_txns=[txn("t", -YEAR)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(job.result(), "payment_id") == ["p"]
    assert "RocksDB" in (tmp_path / "output/checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(name, None) is None for name in job.settings)
