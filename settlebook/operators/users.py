"""User segmentation by recency, frequency and monetary value (RFM), and account linking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    least,
    lit,
    localtimestamp,
    percentile_approx,
)

from settlebook.cluster.scratch import checkpoint, spill
from settlebook.functions.numbers import exact_mean, sum_money
from settlebook.functions.rules import first_match, succeeded
from settlebook.functions.times import interval_to_days, local_time_literal
from settlebook.operators.failures import aggregate_failures
from settlebook.scaling.components import connected_components
from settlebook.scaling.ordering import with_tiles
from settlebook.scaling.skew import salted_join

NUM_TILES = 5
SCORE_METRICS = {
    "recency_score": "recency_days",
    "frequency_score": "frequency",
    "monetary_score": "monetary",
}


def user_metrics(transactions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute transaction count, successful spend, recency and failure metrics per user.

    Spend is null for users with no successful transactions. Recency is measured at ``as_of``,
    which defaults to the current time.
    """
    users = aggregate_failures(
        transactions,
        "user_id",
        monetary=sum_money("amount", succeeded()),
        last_txn_date=F.max("created_at"),
    )
    as_of_ts = localtimestamp() if as_of is None else local_time_literal(as_of)
    return users.select(
        "user_id",
        col("total").alias("frequency"),
        "monetary",
        "last_txn_date",
        interval_to_days(as_of_ts - col("last_txn_date")).alias("recency_days"),
        col("failed").alias("failed_txns"),
        col("failure_rate_pct").alias("personal_fail_rate"),
    )


def rfm_user_scores(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each user's RFM metrics, exact quintile scores and segment.

    Quintiles are assigned in ascending metric order, with ties broken by user id. Null spend sorts
    last, so a user with no successful transactions falls in the top monetary quintile.
    """
    users = spill(user_metrics(transactions, as_of))
    total_score = (
        _inverted_recency_score() + col("frequency_score") + col("monetary_score")
    )
    return with_tiles(users, SCORE_METRICS, "user_id", NUM_TILES).withColumns(
        {"rfm_total": total_score, "user_segment": _segment()}
    )


def rfm_segments(transactions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the user count and mean frequency, spend and failure rate of each RFM segment."""
    return (
        rfm_user_scores(transactions, as_of)
        .groupBy("user_segment")
        .agg(
            count("*").alias("user_count"),
            exact_mean("frequency", 20, 1).alias("avg_transactions"),
            exact_mean("monetary", 28, 2).alias("avg_spend_inr"),
            exact_mean("personal_fail_rate", 5, 2).alias("avg_failure_rate_pct"),
        )
        .orderBy(desc_nulls_first("avg_spend_inr"))
    )


def approx_rfm_scores(
    transactions: DataFrame, as_of: datetime | None = None, accuracy: int = 2_000
) -> DataFrame:
    """Compute RFM scores and segments from approximate quintile boundaries.

    This avoids a sort and gives equal values the same score. Each boundary has a relative rank
    error of at most ``1 / accuracy``.
    """
    metrics = ["frequency", "monetary", "recency_days"]
    users = checkpoint(user_metrics(transactions, as_of).select("user_id", *metrics))
    probabilities = [tile / NUM_TILES for tile in range(1, NUM_TILES)]
    values = {
        score: coalesce(col(name).cast("double"), lit(float("inf")))
        for score, name in SCORE_METRICS.items()
    }
    quantile_exprs = [
        percentile_approx(value, probabilities, accuracy) for value in values.values()
    ]
    boundaries = dict(zip(values, users.agg(*quantile_exprs).first()))
    scores = {
        score: sum(
            ((value > boundary).cast("int") for boundary in boundaries[score] or []),
            lit(1),
        )
        for score, value in values.items()
    }
    return users.withColumns(scores).withColumn("user_segment", _segment())


def _inverted_recency_score() -> Column:
    """Invert the recency score so that recently active users score higher."""
    return NUM_TILES + 1 - col("recency_score")


def _segment() -> Column:
    recency = _inverted_recency_score()
    frequency = col("frequency_score")
    segments = [
        (least(recency, frequency, "monetary_score") >= 4, "Champion"),
        (least(recency, frequency) >= 3, "Loyal User"),
        (recency >= 3, "New User"),
    ]
    return first_match(segments, "At Risk")


def linked_user_accounts(transactions: DataFrame) -> DataFrame:
    """Assign each user to a connected component of accounts that share sender handles.

    Users of a handle are linked to its minimum user id rather than pairwise, so the edge count
    grows only linearly with the number of users sharing the handle.
    """
    usage = spill(
        transactions.groupBy("user_id", "sender_upi").agg(count("*").alias("txns"))
    )
    handles = usage.filter(col("sender_upi") != "").select("sender_upi", "user_id")
    shared_handles = (
        handles.groupBy("sender_upi")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = salted_join(handles, shared_handles, ["sender_upi"]).select(
        "user_id", "first_user"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = spill(
        usage.groupBy("user_id")
        .agg(F.sum("txns").alias("txns"))
        .join(components, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"), "txns")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("txns").alias("group_txns")
    )
    return salted_join(members, groups, ["group_id"]).select(
        "user_id", "group_id", "group_users", "group_txns"
    )
