"""User segmentation, retention and activity queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import cohorts, trends, users
from settlebook.queries.period import AS_OF
from settlebook.sources.inputs import transactions


def rfm_user_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's exact recency, frequency and monetary (RFM) quintiles and segment."""
    return users.rfm_user_scores(transactions(spark, data_dir), as_of)


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the user count and average frequency, spend and failure rate per RFM segment."""
    return users.rfm_segments(transactions(spark, data_dir), as_of)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score and segment users by approximate quantiles. Equal values get the same score."""
    return users.approx_rfm_scores(transactions(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users by cohort month and months since first transaction, modulo 12."""
    return cohorts.cohort_retention(transactions(spark, data_dir))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention rate over any number of months.

    Assigning cohorts already groups transactions by user, so exact counts cost nothing extra.
    """
    return cohorts.compute_retention_curves(transactions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active users, and how many had a failed transaction."""
    return trends.approx_active_users(transactions(spark, data_dir))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs linked by shared sender UPI handles."""
    return users.linked_user_accounts(transactions(spark, data_dir))
