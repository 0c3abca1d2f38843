"""Queries for transaction failure rates by dimension and over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.scratch import new_scratch_path
from settlebook.operators import failures, trends
from settlebook.plans.reporting import run_failure_analysis
from settlebook.queries.period import AS_OF
from settlebook.sources.inputs import read_transactions_and_payments, transactions


def failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed transactions with their hour of day."""
    return failures.failed_transactions(transactions(spark, data_dir))


def failure_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts by status and the overall failure rate."""
    return failures.failure_rate_overall(transactions(spark, data_dir))


def failure_rate_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate by payment app."""
    return failures.failure_rate_by_app(transactions(spark, data_dir))


def failure_rate_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate by bank."""
    return failures.failure_rate_by_bank(transactions(spark, data_dir))


def failure_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and total volume by city."""
    return failures.failure_rate_by_city(transactions(spark, data_dir))


def failure_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and successful volume by spending category."""
    return failures.failure_rate_by_category(transactions(spark, data_dir))


def failure_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate by hour of day."""
    return failures.failure_rate_by_hour(transactions(spark, data_dir))


def failure_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate by day of week."""
    return failures.failure_rate_by_weekday(transactions(spark, data_dir))


def failure_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and failed volume by amount band."""
    return failures.failure_by_amount_band(transactions(spark, data_dir))


def top_failure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three apps, banks, cities, categories and hours by failure rate."""
    return failures.top_failure_segments(transactions(spark, data_dir))


def peak_hour_bank_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's morning and evening peak failure rates with its off-peak rate."""
    return failures.peak_hour_bank_failures(transactions(spark, data_dir))


def app_failure_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's excess failures relative to the other apps, by segment."""
    return failures.app_failure_drilldown(transactions(spark, data_dir))


def failure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by every combination of app, bank, city and category, with subtotals."""
    return failures.failure_cube(transactions(spark, data_dir))


def frequent_failing_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivers that account for at least 0.5% of all failed transactions."""
    return failures.frequent_failing_receivers(transactions(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and volume with a seven-day rolling average and day-over-day change."""
    return trends.daily_trend(transactions(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily failure rate and its seven-day rolling average."""
    return trends.rolling_failure_rate(transactions(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, failure rate, volume and user counts by month."""
    return trends.monthly_trend(transactions(spark, data_dir))


def failure_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a bank's failure rate spiked above its trailing four-week baseline."""
    return trends.failure_spike_days(transactions(spark, data_dir))


def failure_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the ten failure, trend and user reports and return their control totals."""
    folder = output_dir or new_scratch_path(spark, "analysis")
    return run_failure_analysis(
        *read_transactions_and_payments(spark, data_dir), folder, as_of
    )
