"""Tests for persisted job outputs, including failure recovery and idempotent reruns."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from settlebook.cli import discover_jobs, main
from settlebook.plans import daily, end_to_end, load, reporting
from settlebook.plans.incremental import FINAL_CUTOFF, IncrementalReconciliation
from settlebook.plans.merge import MergedTable
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources import inputs
from settlebook.sources.commits import KeyedTable
from settlebook.sources.csv_lines import read_lines
from settlebook.sources.reports import read_report
from settlebook.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    to_multiset,
    column,
    append_to_tables,
    make_df,
    make_export_line_rows,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    settlements,
    read_job_sql,
    stop,
    txn,
    write_tables,
)

TIME = "2024-01-07 12:00:00"


def txn_line(transaction_id, amount="100", status="SUCCESS", user="u"):
    return f"{transaction_id},{user},,,{amount},{status},,,,{TIME},,"


def test_rejected_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    # The errors in these lines are synthetic.
    txn_lines = make_export_line_rows(
        b=[txn_line("t1", "2"), txn_line("t2", user=""), "cut"],
        a=[txn_line("t1", status="Done"), txn_line("t1"), txn_line("t" * 51)],
    )
    payment_lines = make_export_line_rows(
        p=["p1,t2,1,,", "p1,t1,5,,", "p2,,7,,", "p2,,7,,"]
    )
    export_dfs = [
        make_df(spark, "txn_csv_lines", lines) for lines in (txn_lines, payment_lines)
    ]
    counts_df = load.load_tables(*export_dfs, str(tmp_path))
    assert to_multiset(counts_df) == to_multiset(
        [("transactions", 1, 5, 100), ("payments", 2, 2, 12)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/*").drop("line_text")
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", 1, "unknown_status"),
        ("a.csv", 3, "oversized_transaction_id"),
        ("b.csv", 1, "repeated_key"),
        ("b.csv", 2, "missing_user_id"),
        ("b.csv", 3, "bad_fields"),
        ("p.csv", 1, "unknown_transaction"),
        ("p.csv", 4, "repeated_key"),
    ]


def test_load_accepts_every_line_of_cleaned_export(spark, awkward_dir, tmp_path):
    multiline_df = make_df(spark, "raw_txns", [txn("two\nlines", city="a\r\nb\n")])
    feed_df = inputs.transaction_feed(spark, awkward_dir).union(multiline_df)
    exported_df = load.export_cleaned_transactions(feed_df, str(tmp_path))
    assert (
        collect_as_dict(exported_df, "transaction_id", "city")["two\nlines"]
        == "a\r\nb\n"
    )
    lines_df = read_lines(spark, str(tmp_path / "cleaned_transactions"))
    counts_df = load.load_tables(
        lines_df, make_df(spark, "payment_csv_lines", []), str(tmp_path)
    )
    assert column(counts_df, "rejected_count") == [0, 0]
    assert to_multiset(
        Warehouse(spark, str(tmp_path)).read(TRANSACTIONS)
    ) == to_multiset(exported_df)


@pytest.mark.parametrize(
    ("run", "reports"), [("reconciliation_run", 14), ("failure_analysis_run", 10)]
)
def test_rerun_overwrites_every_report(
    spark, sample_dir, awkward_dir, tmp_path, run, reports
):
    for data_dir in (sample_dir, awkward_dir):
        discover_jobs()[run](spark, data_dir, str(tmp_path))
    report_names = [path.name for path in tmp_path.glob("[!_]*")]
    assert len(report_names) == reports
    for name in report_names:
        report_df = read_report(spark, str(tmp_path), name)
        assert_matches_sql(report_df, awkward_dir, read_job_sql(discover_jobs()[name]))


def test_audit_writes_reports_and_registers_clean_view(spark, tmp_path):
    raw_df = make_df(
        spark, "raw_txns", [txn("a"), txn("b", 5, status=" success "), txn("b", 999)]
    )
    reporting.run_audit(raw_df, str(tmp_path))
    assert sorted(column(spark.table(reporting.CLEAN_VIEW), "transaction_id")) == [
        "a",
        "b",
    ]
    assert read_report(spark, str(tmp_path), "duplicate_ids").collect() == [("b", 2)]
    assert read_report(spark, str(tmp_path), "duplicate_pairs").count() == 1


def test_failed_csv_pipeline_resumes_from_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    lines_by_table = {
        TRANSACTIONS: [txn_line("paid"), txn_line("lost", "5")],
        PAYMENTS: [f"p,paid,100,SUCCESS,{TIME}"],
    }
    for table, lines in lines_by_table.items():
        (tmp_path / table.name).mkdir()
        (tmp_path / table.name / "1.csv").write_text(
            "\n".join([",".join(table.columns), *lines])
        )
    io_dirs = str(tmp_path), str(tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reporting.reconcile, "missing_payment_count", stop)
        end_to_end.run_all(spark, *io_dirs)

    monkeypatch.setattr(end_to_end, "load_tables", stop)
    monkeypatch.setattr(reporting, "run_audit", stop)
    spark.catalog.dropTempView(reporting.CLEAN_VIEW)
    summary_df = end_to_end.run_all(spark, *io_dirs)
    assert to_multiset(summary_df) == to_multiset(
        [("Valid", 1, 100), ("Missing Payment", 1, 5)]
    )
    assert spark.table(reporting.CLEAN_VIEW).count() == 2
    assert (
        read_report(
            spark, f"{io_dirs[1]}/reconciliation", "reconciliation_report"
        ).count()
        == 2
    )
    assert column(
        read_report(spark, f"{io_dirs[1]}/analysis", "daily_trend"), "total_txns"
    ) == [2]


def test_daily_rerun_overwrites_only_target_date(spark, tmp_path):
    txns_df = make_transactions_df(
        spark,
        [
            txn("eve", datetime(2024, 5, 1, 23, 59)),
            txn("repeat", datetime(2024, 5, 2, 0, 1)),
            txn("later", datetime(2024, 5, 3)),
        ],
    )
    output_dir = str(tmp_path)
    daily.write_anomaly_flags(txns_df, settlements(spark, []), output_dir)
    payments_df = settlements(
        spark,
        [make_payment(txn_id, txn_id, None) for txn_id in ("eve", "repeat", "later")],
    )
    for day in (2, 3):
        daily.rewrite_anomaly_day(txns_df, payments_df, output_dir, date(2024, 5, day))
    flags_df = read_report(spark, output_dir, daily.FLAGS_TABLE)
    assert to_multiset(
        flags_df.select("transaction_id", "missing_payment", "suspected_duplicate")
    ) == to_multiset([("eve", True, False), ("repeat", False, True)])


def test_read_mart_filters_by_date_range(spark, tmp_path):
    days = [(1, 30), (1, 31), (2, 1), (2, 2)]
    txns_df = make_transactions_df(
        spark, [txn(str(day), datetime(2024, *day)) for day in days]
    )
    daily.write_mart(txns_df, settlements(spark, []), str(tmp_path))
    start_date = date(2024, 1, 31)
    end_date = date(2024, 2, 1)
    mart_df = daily.read_mart(spark, str(tmp_path), start_date, end_date)
    assert sorted(column(mart_df, "txn_date")) == [start_date, end_date]


def test_failed_or_repeated_merge_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    feed_df = make_df(
        spark,
        "raw_txns",
        [
            txn("old", status="SUCCESS", received_at=at(1)),
            txn("old", status="FAILED", city="Later", received_at=at(2)),
            txn("old", status="REVERSED", received_at=at(3)),
            txn("new", amount="0.005"),
        ],
    )
    table = MergedTable(spark, str(tmp_path), TRANSACTIONS)
    initial_df = make_transactions_df(
        spark, [txn("old", status="PENDING", bank="Earlier"), txn("kept")]
    )
    table.seed(initial_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        table.merge(feed_df, 1)
    assert to_multiset(table.rows.read()) == to_multiset(initial_df)

    expected = [
        txn("old", status="FAILED", city="Later"),
        txn("kept"),
        txn("new", amount="0.01"),
    ]
    for batch_id, quarantined_count in [(1, 1), (1, 1), (2, 2)]:
        table = MergedTable(spark, str(tmp_path), TRANSACTIONS)
        table.merge(feed_df, batch_id)
        assert to_multiset(table.rows.read()) == to_multiset(
            make_transactions_df(spark, expected)
        )
        assert (
            column(table.quarantine.read(), "reason")
            == ["unknown_status"] * quarantined_count
        )


def test_merges_each_new_feed_and_rejects_reused_batch_id(spark, tmp_path):
    def merge_feed(txn_id, batch_id=None):
        data_dir = write_tables(
            tmp_path / "in", gateway_txns=[txn("loaded")], raw_txns=[txn(txn_id)]
        )
        actions_df = discover_jobs()["merge_transaction_feed"](
            spark, data_dir, str(tmp_path / "out"), batch_id
        )
        return collect_as_dict(actions_df, "transaction_id", "action")

    assert merge_feed("first") == {"loaded": "kept", "first": "inserted"}
    expected_actions = {"loaded": "kept", "first": "kept", "second": "inserted"}
    assert merge_feed("second") == merge_feed("second") == expected_actions
    with pytest.raises(ValueError, match="used for other rows"):
        merge_feed("third", batch_id=2)


def test_orphan_payment_is_quarantined_until_its_transaction_exists(spark, tmp_path):
    feed_df = make_df(
        spark,
        "raw_payments",
        [make_payment("orphan", "later"), make_payment("unnamed", None)],
    )
    table = MergedTable(spark, str(tmp_path), PAYMENTS)
    table.merge(feed_df, 1, make_transactions_df(spark, []))
    assert collect_as_dict(table.quarantine.read(), "payment_id", "reason") == {
        "orphan": "unknown_transaction"
    }
    table.rows.compact()
    table.merge(feed_df, 2, make_transactions_df(spark, [txn("later")]))
    actions = collect_as_dict(table.actions(2), "payment_id", "action")
    assert actions == {"orphan": "inserted", "unnamed": "updated"}


def test_incremental_runs_write_only_new_or_changed_records(
    spark, tmp_path, monkeypatch
):
    txns_df = make_transactions_df(
        spark, [txn("settled", 0), txn("late", 0), txn("early", 250), txn("untimed", 0)]
    )
    payment_offsets = [("settled", 5), ("late", 150), ("early", 50), ("untimed", None)]
    payments_df = settlements(
        spark,
        [
            make_payment(txn_id, txn_id, offset_s)
            for txn_id, offset_s in payment_offsets
        ],
    )

    def run_incremental(cutoff):
        job = IncrementalReconciliation(spark, str(tmp_path))
        job.run(txns_df, payments_df, cutoff)
        assert job.last_cutoff() == cutoff
        written_df = job.records.written_by(job.records.commits()[-1])
        totals = collect_as_dict(job.totals(), "reconciliation_status", "record_count")
        return sorted(column(written_df, "transaction_id")), totals

    assert run_incremental(at(100)) == (
        ["late", "settled", "untimed"],
        {"Valid": 1, "Missing Payment": 2},
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        run_incremental(at(200))
    assert (
        run_incremental(at(200))
        == run_incremental(at(200))
        == (["late"], {"Valid": 2, "Missing Payment": 1})
    )
    assert run_incremental(FINAL_CUTOFF) == (["early", "untimed"], {"Valid": 4})


def test_late_arriving_files_are_processed_after_failure_or_final_cutoff(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    landing_dir = tmp_path / "landing [1] 100%"
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    escaped_dir = str(landing_dir).replace("[", r"\[").replace("]", r"\]")

    def run_incremental(batch_index, cutoff):
        append_to_tables(
            landing_dir,
            **{
                name: tables[name][batch_index::4]
                for name in ("gateway_txns", "payments")
            },
        )
        job = IncrementalReconciliation(spark, str(tmp_path / "out"))
        job.run(*inputs.read_transactions_and_payments(spark, escaped_dir), cutoff)
        return job

    run_incremental(0, datetime(2024, 12, 1))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        run_incremental(1, datetime(2025, 1, 1))
    run_incremental(2, FINAL_CUTOFF)
    full_summary_df = discover_jobs()["reconciliation_summary"](
        spark, write_tables(tmp_path / "whole", **tables)
    )
    assert to_multiset(run_incremental(3, FINAL_CUTOFF).totals()) == to_multiset(
        full_summary_df.drop("pct_of_total")
    )


def test_only_new_rows_are_ingested_from_rewritten_file(spark, tmp_path):
    def run_incremental(txns, payments, cutoff):
        data_dir = write_tables(tmp_path / "data", gateway_txns=txns, payments=payments)
        job = IncrementalReconciliation(spark, str(tmp_path / "out"))
        job.run(*inputs.read_transactions_and_payments(spark, data_dir), cutoff)
        return to_multiset(job.records.read().select("transaction_id", "payment_id"))

    txns, payments = [txn("a"), txn("b")], [
        make_payment("1", "a"),
        make_payment("2", "c"),
    ]
    assert run_incremental(txns, payments, at(100)) == to_multiset(
        [("a", "1"), ("b", None)]
    )
    txns, payments = [*txns, txn("c")], [*payments, make_payment("3", "b")]
    assert run_incremental(txns, payments, FINAL_CUTOFF) == to_multiset(
        [("a", "1"), ("b", "3"), ("c", "2")]
    )


def test_cli_passes_options_and_saves_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "ageing")
    main(
        ["open_item_ageing", sample_dir, "--as-of", "2023-10-05", "--save", output_path]
    )
    assert set(column(spark.read.parquet(output_path), "age_band")) == {"0-7"}


def test_job_index_matches_discovered_jobs():
    index = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", index, re.MULTILINE)) == sorted(
        discover_jobs()
    )


def test_cli_prints_result(spark, sample_dir, capsys):
    main(["raw_record_count", sample_dir])
    assert (
        str(inputs.transaction_feed(spark, sample_dir).count())
        in capsys.readouterr().out
    )
