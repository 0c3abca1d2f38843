"""Tests for table storage layout and atomic commits."""

from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
)

from settlebook.cluster.files import SUPERSEDED, is_file
from settlebook.cluster.scratch import ScratchDir, get_checkpoint_dir, spill
from settlebook.operators.records import (
    build_settlement_records,
    get_unpaid_transactions,
)
from settlebook.plans.load import store_tables
from settlebook.queries.operations import user_dispute_lookup
from settlebook.scaling.skew import ROWS_PER_KEY_SETTING
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources import commits, inputs
from settlebook.sources.commits import AppendTable, KeyedTable
from settlebook.sources.csv_files import read_csv, write_csv
from settlebook.sources.reports import read_report, replace_table
from settlebook.sources.warehouse import ROWS_PER_BUCKET_SETTING, Warehouse
from tests.support import (
    to_multiset,
    column,
    configured,
    final_plan,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    settlements,
    stop,
    txn,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    """Write the tables twice, then drop their catalog entries to simulate a new session."""
    warehouse_dir = str(tmp_path_factory.mktemp("stored") / "it's here")
    txns_df, payments_df = inputs.read_transactions_and_payments(spark, awkward_dir)
    store_tables(txns_df.limit(3), payments_df.limit(3), warehouse_dir)
    store = Warehouse(spark, warehouse_dir)
    for table, df in [(TRANSACTIONS, txns_df), (PAYMENTS, payments_df)]:
        store.replace(table, df, buckets=3)
        spark.sql(f"DROP TABLE {store.catalog_name(table)}")
    return store


def test_overwritten_tables_match_latest_input(spark, warehouse, awkward_dir):
    assert to_multiset(warehouse.read(TRANSACTIONS)) == to_multiset(
        inputs.transactions(spark, awkward_dir)
    )
    assert to_multiset(warehouse.read(PAYMENTS)) == to_multiset(
        inputs.payments(spark, awkward_dir)
    )


def test_bucketed_tables_join_without_shuffle(spark, warehouse):
    input_dfs = warehouse.read(TRANSACTIONS), warehouse.read(PAYMENTS)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(build_settlement_records(*input_dfs))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_read_prunes_partitions_by_month_and_status(spark, warehouse, awkward_dir):
    partition_df = warehouse.read(
        TRANSACTIONS, month=date(2024, 3, 15), status="FAILED"
    )
    predicate = (
        "status = 'FAILED' AND year(created_at) = 2024 AND month(created_at) = 3"
    )
    assert to_multiset(partition_df) == to_multiset(
        inputs.transactions(spark, awkward_dir).filter(predicate)
    )
    assert partition_df.inputFiles()
    assert all(
        "month_start=2024-03-01/status_group=FAILED" in path
        for path in partition_df.inputFiles()
    )


def test_every_file_is_sorted_by_user(warehouse):
    rows = warehouse.read(TRANSACTIONS).select(input_file_name(), "user_id").collect()
    assert all(
        prev[1] <= curr[1] for prev, curr in pairwise(rows) if prev[0] == curr[0]
    )


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("count", [1, 20])
def test_user_lookup_skips_most_stored_rows(spark, large_sample_dir, tmp_path, count):
    txns_df = inputs.transactions(spark, large_sample_dir)
    store = Warehouse(spark, str(tmp_path))
    store.replace(TRANSACTIONS, txns_df, buckets=1 if count == 1 else 8)
    counts_df = txns_df.groupBy("user_id").count()
    user_ids = column(
        counts_df.filter("count = 2").orderBy(F.hash("user_id")).limit(count), "user_id"
    )
    user_txns_df = store.read(TRANSACTIONS, users=user_ids)
    assert 2 * count <= rows_scanned(user_txns_df) < txns_df.count() / 3
    assert to_multiset(user_txns_df) == to_multiset(
        txns_df.filter(col("user_id").isin(user_ids))
    )


def test_subsequent_dispute_lookups_reuse_stored_tables(spark, tmp_path):
    txns = [
        txn("a", user_id="x"),
        txn("b", user_id="x"),
        txn("c", user_id="X"),
        txn("d"),
    ]
    payments = [
        make_payment("1", "a"),
        make_payment("2", "a"),
        make_payment("3", "c"),
        make_payment("4", "d"),
    ]
    data_dir = write_tables(tmp_path / "data", gateway_txns=txns, payments=payments)

    def look_up_disputes(source_dir, user_ids):
        result_df = user_dispute_lookup(
            spark, source_dir, str(tmp_path / "stored"), user_ids
        )
        return to_multiset(result_df.select("transaction_id", "payment_id"))

    assert look_up_disputes(data_dir, None) == to_multiset(
        [("a", "1"), ("a", "2"), ("b", None)]
    )
    assert look_up_disputes("no longer there", ["X", "X", "unknown"]) == to_multiset(
        [("c", "3")]
    )
    assert not look_up_disputes("no longer there", [])


def max_rows_per_task(df):
    return max(to_multiset(df.select(spark_partition_id())).values())


@pytest.mark.parametrize("count", [200, 800])
def test_dispute_lookup_rows_per_task_stay_bounded_as_input_grows(
    spark, tmp_path, count
):
    txns = [txn(f"t{n}", n % 3 * 31 * 86_400, n, user_id=f"u{n}") for n in range(count)]
    payments = [make_payment("p", f"t{count - 1}")]
    data_dir = write_tables(tmp_path / "data", gateway_txns=txns, payments=payments)
    store = Warehouse(spark, str(tmp_path / "stored"))
    conf = {
        ROWS_PER_BUCKET_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        user_ids = column(user_dispute_lookup(spark, data_dir, store.folder), "user_id")
        assert (
            max_rows_per_task(
                get_unpaid_transactions(store.read(TRANSACTIONS), store.read(PAYMENTS))
            )
            < 130
        )
    assert sorted(user_ids) == [f"u{n}" for n in range(count - 21, count - 1)]


@pytest.mark.parametrize(("charged", "settled"), [(600, 10), (10, 600)])
def test_control_totals_are_distributed_whichever_table_is_larger(
    spark, tmp_path, charged, settled
):
    txns_df = make_transactions_df(spark, [txn(f"t{n}") for n in range(charged)])
    payments_df = settlements(
        spark, [make_payment(f"p{n}", f"t{n // 2}") for n in range(settled)]
    )
    store = Warehouse(spark, str(tmp_path))
    month = date(2024, 1, 1)
    with configured(spark, {ROWS_PER_BUCKET_SETTING: "100"}):
        totals_df = store_tables(txns_df, payments_df, store.folder)
    assert to_multiset(totals_df) == to_multiset(
        [
            ("transactions", month, "SUCCESS", charged, charged, 100 * charged),
            ("payments", month, "SUCCESS", settled, settled // 2, 100 * settled),
        ]
    )
    for table in (TRANSACTIONS, PAYMENTS):
        assert (
            max_rows_per_task(store.read(table).select("transaction_id").distinct())
            < 130
        )


def max_rows_aggregated_per_task(plan):
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    partition_sizes = [max_rows_aggregated_per_task(child) for child in children]
    if plan.nodeName().endswith("Aggregate"):
        partition_sizes += map(len, plan.child().execute().toJavaRDD().glom().collect())
    return max(partition_sizes, default=0)


@pytest.mark.parametrize(
    ("count", "repeated"),
    [(600, []), (1200, []), (1200, [None]), (1200, [None, "t0", ""])],
)
def test_distinct_count_rows_per_task_stay_bounded_as_input_grows(
    spark, tmp_path, count, repeated
):
    txn_ids = [f"t{n}" for n in range(count)] + 300 * repeated
    statuses = ["SUCCESS", None]
    payments = [
        make_payment(f"{s}{n}", t, status=s)
        for n, t in enumerate(txn_ids)
        for s in statuses
    ]
    with configured(
        spark, {ROWS_PER_KEY_SETTING: "200", "spark.sql.shuffle.partitions": "2"}
    ):
        totals_df = store_tables(
            make_transactions_df(spark, []),
            settlements(spark, payments),
            str(tmp_path),
            buckets=1,
        )
        # Disable AQE because an adaptive plan does not expose its child nodes.
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert (
                max_rows_aggregated_per_task(
                    totals_df._jdf.queryExecution().executedPlan()
                )
                < 300
            )
    expected_totals = len(txn_ids), len(set(txn_ids) - {None}), 100 * len(txn_ids)
    assert to_multiset(totals_df) == to_multiset(
        [("payments", date(2024, 1, 1), s, *expected_totals) for s in statuses]
    )


def test_small_file_has_small_bloom_filter(spark, tmp_path):
    payments_df = settlements(
        spark, [make_payment(f"p{n}", f"t{n}") for n in range(100)]
    )
    Warehouse(spark, str(tmp_path)).replace(PAYMENTS, payments_df, buckets=1)
    assert max(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 16 << 10


def test_failed_overwrite_leaves_previous_table_readable(spark, tmp_path):
    output_dir = str(tmp_path)
    payments_df = settlements(spark, [make_payment("p", "t")])
    failing_df = spill(payments_df).withColumn(
        "payment_id", raise_error("disk full").cast("string")
    )
    store = Warehouse(spark, output_dir)
    writers = [
        lambda df: replace_table(df, output_dir, "report"),
        lambda df: write_csv(df, output_dir, "export"),
        lambda df: store.replace(PAYMENTS, df, buckets=2),
    ]
    for write in writers:
        write(payments_df)
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    assert to_multiset(read_report(spark, output_dir, "report")) == to_multiset(
        payments_df
    )
    assert to_multiset(
        read_csv(spark, f"{output_dir}/export", PAYMENTS)
    ) == to_multiset(payments_df)
    assert to_multiset(store.read(PAYMENTS)) == to_multiset(payments_df)


def test_replace_table_can_overwrite_its_own_source(spark, tmp_path):
    original_df = replace_table(spark.range(3), str(tmp_path), "report")
    assert column(
        replace_table(original_df.filter("id = 2"), str(tmp_path), "report"), "id"
    ) == [2]


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(PAYMENTS)


def test_replace_table_archives_previous_version(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path), "report")
    assert column(replace_table(spark.range(5, 6), str(tmp_path), "report"), "id") == [
        5
    ]
    (archived_path,) = tmp_path.glob(f"{SUPERSEDED}/*/report")
    assert column(spark.read.parquet(str(archived_path)), "id") == [0]


def test_scratch_dir_deletes_only_its_own_tables(spark):
    retained_df = spill(spark.range(3))
    with ScratchDir(spark) as scratch:
        temp_files = scratch.spill(spark.range(3)).inputFiles()
        assert all(is_file(spark, path) for path in temp_files)
    assert not any(is_file(spark, path) for path in temp_files)
    assert retained_df.count() == 3


def test_append_is_idempotent_and_ignores_incomplete_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), 0)
    table.append(spark.range(5, 6), 0)
    spark.range(7, 9).write.parquet(str(tmp_path / "commit=1"))
    assert column(table.read(), "id") == [0]
    table.append(spark.range(1, 2), 1)
    assert sorted(column(table.read(), "id")) == [0, 1]


def test_upsert_updates_inserts_and_deletes_before_and_after_compaction(
    spark, tmp_path
):
    ddl = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), ddl, ["key"])
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2, "c": 2}, ["b"]),
        ({"b": 3, None: 3}, ["c"]),
        ({"d": 4}, [None]),
    ]
    snapshots = [{}]
    for commit, (upserts, deleted_keys) in enumerate(batches):
        upserts_df = spark.createDataFrame(list(upserts.items()), ddl)
        table.upsert(
            upserts_df,
            commit,
            spark.createDataFrame([(key, 0) for key in deleted_keys], ddl),
        )
        snapshots.append(
            {
                k: v
                for k, v in {**snapshots[-1], **upserts}.items()
                if k not in deleted_keys
            }
        )
        assert to_multiset(table.read()) == to_multiset(snapshots[-1].items())
        if commit == 2:
            table.compact()
    assert collect_as_dict(table.read(as_of=1), "key", "value") == snapshots[2]
    assert not any("commit=0" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="older"):
        table.upsert(upserts_df, -1)


def test_tiered_compaction_bounds_read_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MERGED_AT_ONCE", 3)

    def open_table():
        return KeyedTable(spark, str(tmp_path), "id bigint, version int", ["id"])

    table, expected = open_table(), {}
    for commit in range(29):
        upserts_df = spark.range(10 * commit, 10 * commit + 15, numPartitions=1)
        deletes_df = spark.range(commit - 1, commit)
        table.upsert(upserts_df.withColumn("version", lit(commit)), commit, deletes_df)
        expected |= dict.fromkeys(range(10 * commit, 10 * commit + 15), commit)
        expected.pop(commit - 1, None)
        # At most two segments in each compaction tier (1, 3 and 9 commits per segment).
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 6
    assert collect_as_dict(open_table().read(), "id", "version") == expected
    assert open_table().read(as_of=13).count() == 145 - 13
    rewritten_count = spark.read.parquet(
        *map(str, tmp_path.glob("changes/_merged/*"))
    ).count()
    assert rewritten_count <= 3 * 29 * 16


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_writer_caches_directory_listing_but_detects_new_writer(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.setattr(commits.files, "names_in", stop)
        table.append(spark.range(1), 1)
        assert table.pieces(before=2) == [[0], [1]]
    AppendTable(spark, str(tmp_path), "id bigint").append(spark.range(1), 7)
    assert table.read().count() == 3
