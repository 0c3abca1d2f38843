"""Tests for model convergence, held-out performance against baselines, and data leakage."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from settlebook.functions.times import local_time_literal
from settlebook.models import delay, failure, outliers, traffic
from settlebook.queries import predictions
from settlebook.queries.period import AS_OF, FORECAST_FROM, TRAIN_BEFORE
from settlebook.queries.shared_sql import PROCESSING_SECONDS, RECORDS
from settlebook.sources import inputs
from tests.support import (
    to_multiset,
    column,
    make_transactions_df,
    collect_as_dict,
    make_payment,
    run_sql,
    settlements,
    txn,
    write_tables,
)

DAY = 86_400


def query_to_pandas(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture
def misspelt_dir(tmp_path):
    """Write a transaction dataset with 5,000 distinct bank name spellings."""
    rng = random.Random(0)
    statuses = ["SUCCESS", "SUCCESS", "FAILED"]
    banks = [f"bank {n}" for n in range(5_000)] + rng.choices(
        ["bank 1", "bank 2"], k=1_000
    )
    txns = [
        txn(
            str(n),
            rng.randrange(DAY),
            status=rng.choice(statuses),
            bank=bank,
            upi_app=bank[-1],
        )
        for n, bank in enumerate(banks)
    ]
    return write_tables(tmp_path, gateway_txns=txns)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "misspelt_dir"])
def test_odds_ratios_minimise_regularised_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    txns_pdf = query_to_pandas(
        data_dir, "SELECT *, strftime(created_at, '%H') AS hour FROM gateway_txns"
    )
    labels = (txns_pdf.status == "FAILED").to_numpy(float)
    odds = predictions.adjusted_failure_odds(spark, data_dir).collect()
    indicators = np.array(
        [[v == r.segment for v in txns_pdf[r.dimension]] for r in odds], float
    )
    assert (indicators.sum(axis=0) == 4).all()
    assert [(r.total, r.failed) for r in odds] == list(
        zip(indicators.sum(1), indicators @ labels)
    )

    weights = np.log([row.odds_ratio for row in odds])
    intercept = 0.0
    for _ in range(30):
        probs = 1 / (1 + np.exp(-(intercept + weights @ indicators)))
        intercept -= (probs - labels).sum() / (probs * (1 - probs)).sum()
    gradient = indicators @ (probs - labels) / len(labels) + 2 * 0.0005 * weights
    assert np.abs(gradient).max() < 1e-11


def test_odds_ratios_are_one_without_failures(spark):
    txns_df = make_transactions_df(spark, [txn("a", bank="x"), txn("b", bank="y")])
    assert set(column(failure.adjusted_failure_odds(txns_df), "odds_ratio")) == {1.0}


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
class TestHeldOutQuality:
    @pytest.fixture
    def data_dir(self, request, data):
        return request.getfixturevalue(data)

    def test_failure_risk(self, spark, data_dir):
        scored_pdf = predictions.failure_risk_model(spark, data_dir).toPandas()
        failed = scored_pdf.is_failed
        probs = scored_pdf.failure_probability
        auc = (probs.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
        train_pdf = query_to_pandas(
            data_dir, f"FROM gateway_txns WHERE created_at < '{TRAIN_BEFORE}'"
        )

        def log_loss(predicted):
            return -np.log(np.where(failed, predicted, 1 - predicted)).mean()

        assert auc >= 0.60
        assert log_loss(probs) < log_loss((train_pdf.status == "FAILED").mean())

    def test_settlement_delay(self, spark, data_dir):
        delays_sql = f"""
            SELECT transaction_id, created_at, processed_at, {PROCESSING_SECONDS} AS seconds FROM (
                SELECT transaction_id, created_at,
                       min(if(processed_at >= created_at, processed_at, NULL)) AS processed_at
                FROM {RECORDS} GROUP BY 1, 2)"""
        result_df = predictions.settlement_delay_model(spark, data_dir)
        holdout_sql = f"({delays_sql}) WHERE created_at >= '{TRAIN_BEFORE}'"
        _, expected = run_sql(
            data_dir, f"SELECT transaction_id, seconds FROM {holdout_sql}"
        )
        assert to_multiset(result_df.drop("predicted_seconds")) == to_multiset(expected)

        train_pdf = query_to_pandas(
            data_dir, f"FROM ({delays_sql}) WHERE processed_at < '{TRAIN_BEFORE}'"
        )
        scored_pdf = result_df.dropna().toPandas()
        observed = scored_pdf.actual_seconds.astype(float)
        median = float(train_pdf.seconds.median())

        def mean_abs_log_error(predicted):
            return np.abs(np.log1p(observed) - np.log1p(predicted)).mean()

        assert mean_abs_log_error(
            scored_pdf.predicted_seconds
        ) <= 0.97 * mean_abs_log_error(median)

    def test_hourly_load(self, spark, data_dir):
        hourly_pdf = predictions.hourly_load_forecast(spark, data_dir).toPandas()
        assert len(hourly_pdf) == hourly_pdf.hour_start.nunique() == 744
        assert hourly_pdf.forecast_failed.between(0, hourly_pdf.forecast_txns).all()
        txns_pdf = query_to_pandas(data_dir, "FROM gateway_txns")
        age_seconds = (FORECAST_FROM - txns_pdf.created_at).dt.total_seconds()
        assert hourly_pdf.actual_txns.sum() == (age_seconds <= 0).sum()

        recent_pdf = txns_pdf[(age_seconds > 0) & (age_seconds <= 28 * DAY)]
        baselines = {"txns": len(recent_pdf) / 672}
        # Failures are too rare to show a pattern in a small sample.
        if hourly_pdf.actual_txns.sum() >= 5000:
            baselines["failed"] = (recent_pdf.status == "FAILED").sum() / 672
        for metric, mean in baselines.items():
            actual = hourly_pdf[f"actual_{metric}"]
            forecast = hourly_pdf[f"forecast_{metric}"]
            assert ((actual - forecast) ** 2).mean() <= 0.9 * (
                (actual - mean) ** 2
            ).mean()

    def test_user_clusters(self, spark, data_dir):
        users_pdf = predictions.user_behaviour_clusters(spark, data_dir).toPandas()
        log_spend = np.log1p(users_pdf.monetary.astype(float).fillna(0).clip(lower=0))
        features = np.column_stack(
            [users_pdf.recency_days, np.log(users_pdf.frequency), log_spend]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(users_pdf.cluster_no) == set(range(5))
        centroids = np.array(
            [features[users_pdf.cluster_no == n].mean(axis=0) for n in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == users_pdf.cluster_no).mean() >= 0.95
        assert ((features - centroids[users_pdf.cluster_no]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()


def test_failure_risk_and_load_forecast_have_no_target_leakage(spark, sample_dir):
    txns_df = inputs.transactions(spark, sample_dir)
    in_january = col("created_at") >= local_time_literal(FORECAST_FROM)
    relabelled_df = txns_df.withColumn(
        "status", when(in_january, "FAILED").otherwise(col("status"))
    )
    risk_dfs = [
        failure.backtest_failure_risk(df, TRAIN_BEFORE)
        for df in (txns_df, relabelled_df)
    ]
    assert to_multiset(risk_dfs[0].drop("is_failed")) == to_multiset(
        risk_dfs[1].drop("is_failed")
    )
    forecast_dfs = [
        traffic.hourly_load_forecast(df, FORECAST_FROM, AS_OF)
        for df in (txns_df, txns_df.where(~in_january))
    ]
    actual_cols = ("actual_txns", "actual_failed")
    assert to_multiset(forecast_dfs[0].drop(*actual_cols)) == to_multiset(
        forecast_dfs[1].drop(*actual_cols)
    )


def test_predicted_delays_do_not_depend_on_holdout_payments(spark, sample_dir):
    txns_df, payments_df = inputs.read_transactions_and_payments(spark, sample_dir)
    holdout_df = txns_df.where(col("created_at") >= local_time_literal(TRAIN_BEFORE))
    predicted = [
        to_multiset(
            delay.backtest_settlement_delay(txns_df, df, TRAIN_BEFORE).drop(
                "actual_seconds"
            )
        )
        for df in (
            payments_df,
            payments_df.join(holdout_df, "transaction_id", "left_anti"),
        )
    ]
    assert predicted[0] == predicted[1]


def test_forecast_uses_three_year_old_history(spark):
    recent_txns = [txn(str(day), datetime(2024, 12, day, 9)) for day in range(1, 32)]
    old_txns = [txn(f"old {n}", datetime(2021, 12, 1, 15)) for n in range(40)]
    for txns, expected_hours in [(recent_txns, {9}), (recent_txns + old_txns, {9, 15})]:
        forecast_df = traffic.hourly_load_forecast(
            make_transactions_df(spark, txns), FORECAST_FROM, AS_OF
        )
        active_hours = column(forecast_df.where("forecast_txns > 0"), "hour_start")
        assert {hour_start.hour for hour_start in active_hours} == expected_hours


def test_forecast_reproduces_constant_daily_pattern(spark):
    daily_pattern = [(9, "SUCCESS"), (9, "SUCCESS"), (9, "FAILED"), (0, "SUCCESS")]
    txns = [
        txn(f"{day}-{n}", datetime(2024, 12, day, hour), status=status)
        for day in range(1, 32)
        for n, (hour, status) in enumerate(daily_pattern)
    ]
    forecast_df = traffic.hourly_load_forecast(
        make_transactions_df(spark, txns), FORECAST_FROM, AS_OF
    )
    hourly_profile = set(
        to_multiset(
            forecast_df.select(F.hour("hour_start"), "forecast_txns", "forecast_failed")
        )
    )
    assert {row for row in hourly_profile if row[1]} == {(0, 1, 0), (9, 3, 1)}


def test_forecast_must_start_on_the_hour(spark):
    with pytest.raises(ValueError, match="on the hour"):
        traffic.hourly_load_forecast(
            make_transactions_df(spark, []), datetime(2025, 1, 1, 0, 30), AS_OF
        )


def test_fitted_models_score_stream_with_unseen_categories(spark, sample_dir, tmp_path):
    input_dfs = inputs.read_transactions_and_payments(spark, sample_dir)
    risk_model = failure.fit_failure_risk(input_dfs[0])
    delay_model = delay.fit_delay_model(delay.with_first_settlement(*input_dfs))
    landing_dir = write_tables(tmp_path, gateway_txns=[txn("t", bank="A new bank")])
    stream_df = inputs.stream_table(spark, landing_dir, "gateway_txns")
    scored_df = delay.with_predicted_delay(
        failure.with_failure_probability(stream_df, risk_model), delay_model
    )
    writer = scored_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert 0.01 < row.failure_probability < 0.5
    assert 1 < row.predicted_seconds < 300


def test_outlier_scores_are_relative_to_user_history(spark):
    txns, payments = [], []

    def add_settled_txn(
        txn_id, user_id, amount, day, delay_seconds=20, paid_fraction=1
    ):
        txns.append(txn(txn_id, day * DAY, amount, user_id=user_id))
        payments.append(
            make_payment(
                txn_id, txn_id, day * DAY + delay_seconds, amount * paid_fraction
            )
        )

    for day in range(400):
        add_settled_txn(f"small{day}", "frugal", 100 + day % 20, day, 15 + day % 10)
        add_settled_txn(f"large{day}", "lavish", 50_000 + day * 10, day, 15 + day % 10)
    add_settled_txn("splurge", "frugal", 50_000, 401)
    add_settled_txn("stuck", "frugal", 110, 402, delay_seconds=7 * DAY)
    add_settled_txn("halved", "lavish", 52_000, 403, paid_fraction=0.5)
    scores_df = outliers.unusual_transaction_scores(
        make_transactions_df(spark, txns), settlements(spark, payments)
    )
    assert scores_df.count() == len(txns)
    flagged_ids = column(scores_df.where("is_unusual"), "transaction_id")
    assert sorted(flagged_ids) == ["halved", "splurge", "stuck"]


def test_outlier_scores_avoid_category_collisions_and_flag_rare_device(spark):
    txns = [txn(f"home {n}", n * DAY, city="Home") for n in range(5_000)]
    txns += [txn(f"tour {n}", n * DAY, city=f"Town {n}") for n in range(20_000)]
    txns += [
        txn(f"stay {n}", n * DAY, user_id="settled", city="Home") for n in range(100)
    ]
    txns.append(txn("strange", 0, user_id="settled", city="Home", device_type="Kiosk"))
    scores_df = outliers.unusual_transaction_scores(
        make_transactions_df(spark, txns), settlements(spark, [])
    )
    surprisals = collect_as_dict(scores_df, "transaction_id", "setting_surprise")
    assert {
        round(value, 1) for txn_id, value in surprisals.items() if "tour" in txn_id
    } == {3.8}
    assert {value for txn_id, value in surprisals.items() if "home" in txn_id} == {0}
    assert column(scores_df.where("is_unusual"), "transaction_id") == ["strange"]


OUTPUT_COLUMNS = {
    predictions.adjusted_failure_odds: "odds_ratio",
    predictions.failure_risk_model: "failure_probability",
    predictions.settlement_delay_model: "predicted_seconds",
    predictions.hourly_load_forecast: "forecast_failed",
    predictions.user_behaviour_clusters: "cluster_no",
    predictions.unusual_transaction_scores: "unusual_score",
}


@pytest.mark.parametrize("model", OUTPUT_COLUMNS)
def test_outputs_are_finite_on_small_or_edge_case_data(
    spark, model, awkward_dir, empty_dir, tmp_path
):
    txns = [txn("a", FORECAST_FROM), txn("b", FORECAST_FROM, 5, user_id="other")]
    small_dirs = [
        write_tables(tmp_path / str(size), gateway_txns=txns[:size]) for size in (1, 2)
    ]
    for data_dir in (awkward_dir, *small_dirs, empty_dir):
        values = np.array(column(model(spark, data_dir), OUTPUT_COLUMNS[model]), float)
        assert len(values) > 0 or data_dir == empty_dir
        assert (np.isfinite(values) & (values >= 0)).all()
