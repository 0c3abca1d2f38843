"""Transaction outlier detection against per-user baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log10,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from settlebook.cluster.scratch import spill
from settlebook.functions.numbers import zero_if_null
from settlebook.functions.rules import payment_succeeded, settlement_interval
from settlebook.functions.times import interval_to_seconds
from settlebook.operators.records import with_payment_aggregates
from settlebook.scaling.skew import salted_join

# Maps each feature to the minimum standard deviation used for its z-score.
_FEATURES = {"amount": 0.1, "delay": 0.1, "settled_share": 0.02}
_TIME_BUCKET_HOURS = 6


def unusual_transaction_scores(
    transactions: DataFrame,
    payments: DataFrame,
    prior_rows: int = 5,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each transaction against the same user's other transactions.

    - ``amount_z``, ``delay_z``: z-scores of the log amount and the log settlement delay.
    - ``settled_share_z``: likewise for the fraction of the amount settled by successful payments.
    - ``setting_surprise``: how many orders of magnitude less likely this context (device, city and
      time of day) is than the user's most frequent one. A 5 is about as rare as a z-score of 5.

    A score is null when its input is missing. ``unusual_score`` is the Euclidean norm of all four,
    and ``is_unusual`` flags scores at or above ``threshold``. Each user's baseline is smoothed with
    ``prior_rows`` pseudo-observations from the population, so new users are scored on that alone.
    """
    features = spill(_extract_features(transactions, payments))
    profiles, global_stats = _compute_baseline_stats(features)
    scores = {
        f"{name}_z": _leave_one_out_z_score(name, global_stats, prior_rows)
        for name in _FEATURES
    }
    scores["setting_surprise"] = _context_surprisal(global_stats)
    return (
        salted_join(features, profiles, ["user_id", "setting"])
        .withColumns(scores)
        .select("transaction_id", "user_id", "amount", "created_at", *scores)
        .withColumn(
            "unusual_score", sqrt(sum(zero_if_null(name) ** 2 for name in scores))
        )
        .withColumn("is_unusual", col("unusual_score") >= threshold)
    )


def _compute_baseline_stats(features: DataFrame) -> tuple[DataFrame, Row]:
    """Compute each feature's count, sum and sum of squares, per user and globally.

    The per-user statistics are repeated on each ``(user_id, setting)`` row.
    """
    moments = {}
    for feature in _FEATURES:
        value = col(f"{feature}_x")
        moments[f"{feature}_n"] = count(value)
        moments[f"{feature}_sum"] = F.sum(value)
        moments[f"{feature}_squares"] = F.sum(value * value)
    by_user_context = spill(
        features.groupBy("user_id", "setting").agg(
            count("*").alias("in_setting"),
            *[moment.alias(name) for name, moment in moments.items()],
        )
    )
    totals = [F.sum(name).alias(name) for name in moments]
    user_stats = by_user_context.groupBy("user_id").agg(
        *totals,
        F.max("in_setting").alias("in_usual_setting"),
        count("*").alias("settings"),
    )
    context_counts = by_user_context.groupBy("setting").agg(
        F.sum("in_setting").alias("anyone_in_setting")
    )
    profiles = salted_join(by_user_context.drop(*moments), context_counts, ["setting"])
    global_stats = by_user_context.agg(
        *totals, F.sum("in_setting").alias("rows")
    ).first()
    return salted_join(profiles, user_stats, ["user_id"]), global_stats


def _context_surprisal(global_stats: Row) -> Column:
    """Return the log10 odds of the user's most frequent context against this one, floored at zero.

    The leave-one-out count is smoothed by a pseudo-count: the context's global frequency times the
    user's number of distinct contexts.
    """
    pseudo_count = (
        col("settings") * col("anyone_in_setting") / (global_stats["rows"] or 1)
    )
    odds = col("in_usual_setting") / (col("in_setting") - 1 + pseudo_count)
    return greatest(log10(odds), lit(0.0))


def _leave_one_out_z_score(feature: str, global_stats: Row, prior_rows: int) -> Column:
    """Compute a z-score against the user's other rows, so an outlier cannot bias its baseline."""
    value = col(f"{feature}_x")
    global_count = global_stats[f"{feature}_n"] or 1

    def leave_one_out_mean(moment: str, row_value: Column) -> Column:
        prior = prior_rows * (global_stats[moment] or 0.0) / global_count
        return (col(moment) - row_value + prior) / (
            col(f"{feature}_n") - 1 + prior_rows
        )

    mean = leave_one_out_mean(f"{feature}_sum", value)
    variance = leave_one_out_mean(f"{feature}_squares", value * value) - mean * mean
    return (value - mean) / sqrt(greatest(variance, lit(_FEATURES[feature] ** 2)))


def _extract_features(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each transaction's context (``setting``) and a ``<feature>_x`` column per feature."""
    enriched = with_payment_aggregates(
        transactions,
        payments,
        processed_at=F.min("processed_at"),
        settled=F.sum(when(payment_succeeded(), col("processed_amount"))),
    )
    amount = col("amount").cast("double")
    time_bucket = floor(hour("created_at") / _TIME_BUCKET_HOURS).alias("part_of_day")
    return enriched.select(
        "transaction_id",
        "user_id",
        "amount",
        "created_at",
        struct("device_type", "city", time_bucket).alias("setting"),
        _signed_log(amount).alias("amount_x"),
        _signed_log(interval_to_seconds(settlement_interval()).cast("double")).alias(
            "delay_x"
        ),
        _signed_log(try_divide("settled", amount)).alias("settled_share_x"),
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))
