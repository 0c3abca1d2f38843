"""SLA metrics for banks and the payment processor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    percentile_approx,
    rank,
    row_number,
    struct,
    when,
)

from settlebook.cluster.scratch import checkpoint
from settlebook.functions import rules
from settlebook.functions.numbers import sum_money, percent
from settlebook.functions.times import (
    interval_literal,
    hour_start,
    interval_to_seconds,
    month_start,
    time_bucket,
)
from settlebook.operators.failures import aggregate_failures
from settlebook.operators.records import (
    build_settlement_records,
    with_payment_aggregates,
)
from settlebook.scaling.ordering import exact_percentile

_SECONDS_PER_HOUR = 3_600


def bank_sla_scorecard(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Report failure rate, missing payments and settlement SLA compliance per bank and month.

    The 95th percentile is exact because it is quoted in discussions with the bank.
    """
    group_cols = ["bank", "month_start"]
    txns_with_month = transactions.withColumn(
        "month_start", month_start(col("created_at"))
    )
    seconds, count = col("seconds"), col("count")
    histogram = checkpoint(
        build_settlement_records(txns_with_month, payments)
        .groupBy(
            *group_cols,
            interval_to_seconds(rules.settlement_interval()).alias("seconds"),
        )
        .agg(
            F.count("processed_at").alias("count"),
            count_if(rules.payment_missing()).alias("missing"),
        )
    )
    failure_stats = aggregate_failures(txns_with_month, *group_cols)
    delay_stats = histogram.groupBy(group_cols).agg(
        F.sum("missing").alias("missing_payments"),
        F.sum(count).alias("timed"),
        F.sum(when(seconds <= rules.MODERATE_DELAY_S, count).otherwise(0)).alias(
            "prompt"
        ),
        F.sum(when(seconds > rules.HIGH_DELAY_S, count).otherwise(0)).alias(
            "high_delays"
        ),
    )
    p95_delays = exact_percentile(
        histogram.filter(seconds.isNotNull()), group_cols, "seconds", 95
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        # Struct fields are compared null-safely, so rows with a null bank still match.
        return df.withColumn("card", struct(*group_cols)).drop(*group_cols)

    failure_rank_window = Window.partitionBy("card.month_start").orderBy(
        desc("failure_rate_pct")
    )
    return (
        with_join_key(failure_stats)
        .join(with_join_key(delay_stats), "card")
        .join(with_join_key(p95_delays), "card", "left")
        .select(
            "card.*",
            col("total").alias("total_txns"),
            "failure_rate_pct",
            "missing_payments",
            col("timed").alias("timed_payments"),
            percent(col("prompt"), col("timed")).alias("within_sla_pct"),
            "high_delays",
            seconds.alias("p95_seconds"),
            rank().over(failure_rank_window).alias("failure_rank"),
        )
    )


def approx_delay_percentiles(matched: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p95 and p99 settlement delays per app, per bank and overall.

    After the join, only quantile sketches are shuffled. Their rank error is ``1 / accuracy``.
    """
    percentiles = (50, 95, 99)
    delays = matched.filter(col("processed_at").isNotNull()).select(
        interval_to_seconds(rules.settlement_interval())
        .cast("double")
        .alias("seconds"),
        "upi_app",
        "bank",
        lit(None).cast("string").alias("all"),
    )
    estimates = percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        delays.unpivot("seconds", None, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("gap_count"),
            *[
                estimates[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def settlement_outage_windows(
    transactions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find periods of consecutive clock hours where most successful transactions lack a payment."""
    is_missing = rules.payment_missing()
    outage_hours = (
        with_payment_aggregates(transactions.filter(rules.succeeded()), payments)
        .groupBy(hour_start(col("created_at")).alias("hour"))
        .agg(
            F.count("*").alias("successes"),
            count_if(is_missing).alias("missing"),
            sum_money("amount", is_missing).alias("at_risk"),
        )
        .filter(col("missing") * 2 > col("successes"))
    )
    # Gaps and islands: hour index minus row number is constant across consecutive hours.
    # The unpartitioned window only processes one row per outage hour.
    outage_id = time_bucket(col("hour"), _SECONDS_PER_HOUR) - row_number().over(
        Window.orderBy("hour")
    )
    return (
        outage_hours.withColumn("run", outage_id)
        .groupBy("run")
        .agg(
            F.min("hour").alias("window_start"),
            (F.max("hour") + interval_literal(_SECONDS_PER_HOUR)).alias("window_end"),
            F.sum("successes").alias("success_txns"),
            F.sum("missing").alias("missing_count"),
            sum_money("at_risk").alias("amount_at_risk_inr"),
        )
        .drop("run")
    )
