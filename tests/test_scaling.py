"""Tests that distributed primitives match their single-task equivalents and balance the load."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    greatest,
    lag,
    lead,
    lit,
    ntile,
    spark_partition_id,
    struct,
    when,
)

from settlebook.cluster.scratch import spill
from settlebook.functions.times import interval_literal
from settlebook.scaling.components import connected_components
from settlebook.scaling.lookup import FILTER_WORDS_SETTING, bloom_prefilter
from settlebook.scaling.neighbours import with_neighbours
from settlebook.scaling.ordering import (
    exact_percentile,
    spread_sort,
    with_running_totals,
    with_tiles,
)
from settlebook.scaling.skew import (
    ROWS_PER_KEY_SETTING,
    estimated_bytes,
    detect_skew,
    grid_join,
    salted_join,
)
from tests.support import (
    SKEW_CONF,
    to_multiset,
    column,
    configured,
    make_transactions_df,
    collect_as_dict,
    txn,
)


@pytest.fixture(autouse=True)
def separate_tasks(spark):
    with configured(spark, {**SKEW_CONF, ROWS_PER_KEY_SETTING: "200"}):
        yield


def largest_task_share(df):
    partition_sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key = when(F.col("id") < 1000, 0).when(F.col("id") < 2000, F.col("id"))
    return spark.range(3000).select("id", key.alias("key"))


def test_detect_skew_flags_only_hot_keys(skewed):
    assert skewed.filter(detect_skew(skewed, ["key"]) > 0).count() == 2000
    assert detect_skew(skewed, ["id"]) is None


def test_detect_skew_finds_hot_key_in_small_file(spark):
    df = spill(spark.range(2_000_000, numPartitions=1).select(lit("same").alias("key")))
    assert estimated_bytes(df) < 50_000
    with configured(spark, {ROWS_PER_KEY_SETTING: "500000"}):
        assert df.select(detect_skew(df, ["key"])).first()[0] > 1


def test_hot_keys_get_partitions_proportional_to_row_count(spark):
    df = spark.range(1_000_000).select(greatest(F.col("id") % 20, lit(9)).alias("key"))
    tasks_df = df.distinct().withColumn("tasks", detect_skew(df, ["key"]))
    tasks_per_key = collect_as_dict(tasks_df, "key", "tasks")
    assert 4 <= tasks_per_key.pop(9) <= 8
    assert set(tasks_per_key.values()) == {1}


def test_join_size_estimate_is_sum_of_inputs_not_product(spark):
    left_df = spark.range(1000)
    right_df = spark.range(2000)
    assert estimated_bytes(left_df.join(right_df, "id")) == estimated_bytes(
        left_df
    ) + estimated_bytes(right_df)


def test_spread_sort_orders_rows_and_splits_ties_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).select(
        (F.col("id") % 10 > 0).alias("tied")
    )
    sorted_rows = (
        spread_sort(df, "tied").withColumn("task", spark_partition_id()).collect()
    )
    assert [row.tied for row in sorted_rows] == [False] * 400 + [True] * 3600
    assert max(to_multiset([row.task] for row in sorted_rows).values()) < 4000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    keys = [0, 0, 1500, 9999, None]
    right_df = spark.createDataFrame(list(enumerate(keys)), "other int, key bigint")
    assert to_multiset(salted_join(skewed, right_df, ["key"], how)) == to_multiset(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "right"])
def test_salted_join_splits_hot_keys_across_partitions(spark, skewed, how):
    right_df = spark.range(500).toDF("key")
    assert largest_task_share(skewed.join(right_df, "key", how)) > 1 / 3
    assert largest_task_share(salted_join(skewed, right_df, ["key"], how)) < 1 / 4


def test_grid_join_matches_plain_join(spark, skewed):
    keys = [0] * 3 + [1500] * 400 + [1501, 9999, None]
    right_df = spill(
        spark.createDataFrame(list(enumerate(keys)), "other int, key bigint")
    )
    left_df = spill(skewed.union(spark.range(300).select("id", lit(-1))))
    assert to_multiset(grid_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key", "left")
    )


def test_grid_join_partitions_many_to_many_key_by_output_size(spark):
    duplicates_df = spill(
        spark.range(4_000, numPartitions=1).select(lit("id").alias("key"))
    )
    with configured(spark, {ROWS_PER_KEY_SETTING: "500000"}):
        joined_df = grid_join(duplicates_df, duplicates_df, "key")
        assert joined_df.count() == 4_000**2
        assert largest_task_share(joined_df) < 1 / 4


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1_000_000, 5_005), (500, 15_000), (1, 100_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, words, most_kept):
    with configured(spark, {FILTER_WORDS_SETTING: words}):
        candidate_ids = column(
            bloom_prefilter(spark.range(100_000), spark.range(5_000), ["id"]), "id"
        )
    assert set(candidate_ids) >= set(range(5_000))
    assert len(candidate_ids) <= most_kept


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot spread"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("size", [1, 3, 7, 401])
def test_with_tiles_matches_ntile(spark, size):
    rng = random.Random(size)
    df = spark.createDataFrame(
        [
            (f"é{n}", rng.choice([1, 1, 1, 2, None]), rng.randint(-99, 99))
            for n in range(size)
        ],
        "name string, tied int, varied int",
    )
    measure_by_score = {"a": "tied", "b": "varied"}
    expected_cols = {
        score: ntile(5).over(Window.orderBy(asc_nulls_last(measure), "name"))
        for score, measure in measure_by_score.items()
    }
    assert to_multiset(with_tiles(df, measure_by_score, "name", 5)) == to_multiset(
        df.withColumns(expected_cols)
    )


def test_running_totals_continue_across_blocks(spark):
    totals_df = with_running_totals(
        spark.range(500), [desc("id")], {"sum": F.col("id")}
    )
    assert collect_as_dict(totals_df, "id", "sum") == {
        n: sum(range(n, 500)) for n in range(500)
    }


@pytest.mark.parametrize("pct", [1, 50, 95, 100])
def test_percentiles_are_exact(spark, pct):
    rng = random.Random(pct)
    groups = {
        name: sorted(Decimal(rng.randint(-300, 900)) / 100 for _ in range(size))
        for name, size in [(None, 20), ("one", 1), ("many", 777)]
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts_df = (
        spark.createDataFrame(rows, "name string, x decimal(9,2)")
        .groupBy("name", "x")
        .count()
    )
    expected = {
        name: values[-(-len(values) * pct // 100) - 1]
        for name, values in groups.items()
    }
    assert (
        collect_as_dict(exact_percentile(counts_df, ["name"], "x", pct), "name", "x")
        == expected
    )


@pytest.mark.parametrize("instants", [1, 3000])
def test_with_neighbours_matches_lag_and_lead_on_hot_key(spark, instants):
    rng = random.Random(instants)
    user_ids = ["busy", "busy", "busy", None, "quiet"]
    offsets = [rng.randrange(instants) * 100 for _ in range(3000)]
    txns = [
        txn(f"t{n}", offset, user_id=rng.choice(user_ids))
        for n, offset in enumerate(offsets)
    ]
    txns_df = make_transactions_df(spark, txns).select(
        "transaction_id", "user_id", "created_at"
    )
    event_time = F.col("created_at")
    sort_key = struct("created_at", "transaction_id")
    user_window = Window.partitionBy("user_id").orderBy(sort_key)
    neighbour_cols = [lag(sort_key).over(user_window), lead(sort_key).over(user_window)]
    expected_cols = [
        when(F.abs(col["created_at"] - event_time) < interval_literal(300), col)
        for col in neighbour_cols
    ]

    result_df = with_neighbours(
        txns_df, ["user_id"], "created_at", "transaction_id", 300
    )
    assert to_multiset(result_df) == to_multiset(txns_df.select("*", *expected_cols))
    assert largest_task_share(result_df.filter(F.col("previous").isNotNull())) < 0.4


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_connected_components_match_min_label_propagation(spark, shape):
    rng = random.Random(0)
    nodes = rng.sample(range(200), 200)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "star": [(199, node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)],
    }[shape]
    roots = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert to_multiset(components_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
