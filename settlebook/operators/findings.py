"""Summary metrics for management reporting: dataset overview and financial exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from settlebook.functions import rules
from settlebook.functions.numbers import (
    MONEY_TYPE,
    exact_mean,
    sum_money,
    zero_if_null,
    percent,
    decimal_divide,
)
from settlebook.functions.times import interval_to_seconds
from settlebook.operators.duplicates import (
    is_repeat,
    suspected_duplicate_count,
    with_adjacent_charges,
)
from settlebook.operators.records import build_settlement_records
from settlebook.schema import STATUSES


def dataset_overview(transactions: DataFrame) -> DataFrame:
    """Summarize row count, status mix, volume, date range and distinct users, apps and banks."""
    # Multiple distinct counts in one aggregate expand every row, so pre-aggregate by app and bank.
    pre_aggregated = transactions.groupBy("upi_app", "bank", "status").agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("volume"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    total = zero_if_null(F.sum("rows"))
    status_metrics = []
    for status in STATUSES:
        count = zero_if_null(F.sum(when(col("status") == status, col("rows"))))
        status_metrics += [
            count.alias(f"{status.lower()}_count"),
            percent(count, total, places=1).alias(f"{status.lower()}_pct"),
        ]
    return pre_aggregated.agg(
        total.alias("total_transactions"),
        *status_metrics,
        sum_money("volume").alias("total_volume_inr"),
        to_date(F.min("first_at")).alias("first_date"),
        to_date(F.max("last_at")).alias("last_date"),
        transactions.agg(count_distinct("user_id")).scalar().alias("unique_users"),
        count_distinct("upi_app").alias("unique_apps"),
        count_distinct("bank").alias("unique_banks"),
    )


def failed_volume(transactions: DataFrame) -> DataFrame:
    """Compute the count and total amount of failed transactions."""
    return transactions.filter(rules.failed()).agg(
        F.count("*").alias("failed_count"),
        sum_money("amount").alias("failed_volume_inr"),
    )


def missing_payment_exposure(unpaid: DataFrame) -> DataFrame:
    """Compute the count and total amount of successful transactions in ``unpaid``."""
    return unpaid.filter(rules.succeeded()).agg(
        F.count("*").alias("missing_count"),
        sum_money("amount").alias("amount_at_risk_inr"),
    )


def processing_time_overall(pairs: DataFrame) -> DataFrame:
    """Compute the mean and maximum settlement time in seconds."""
    seconds = interval_to_seconds(rules.settlement_interval())
    return pairs.agg(
        exact_mean(seconds, 18, 2).alias("avg_processing_sec"),
        F.max(seconds).cast("decimal(18,2)").alias("max_processing_sec"),
    )


def anomaly_share(records: DataFrame) -> DataFrame:
    """Compute the percentages of valid and anomalous records."""
    valid_count = count_if(rules.reconciliation_status() == rules.VALID)
    return records.agg(*_validity_percentages(valid_count, F.count("*")))


def findings_report(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return all summary metrics in one row, using one scan of each table and a single join."""
    charges = with_adjacent_charges(transactions, rules.DUPLICATE_WINDOW_S, "status")
    charges = charges.withColumn("is_repeat", is_repeat()).drop("previous", "next")
    seconds = interval_to_seconds(rules.settlement_interval())
    is_mismatch = rules.amounts_differ()
    # The join output is already partitioned by transaction, so this needs no extra shuffle.
    per_transaction = (
        build_settlement_records(charges, payments)
        .groupBy("transaction_id", "status", "amount", "is_repeat", "has_payment")
        .agg(
            F.count("*").alias("records"),
            count_if(rules.reconciliation_status() == rules.VALID).alias("valid"),
            count_if(is_mismatch).alias("mismatches"),
            F.sum(when(is_mismatch, F.abs(rules.variance()))).alias("variance"),
            F.count(seconds).alias("timed"),
            F.sum(seconds).alias("seconds"),
            F.max(seconds).alias("longest"),
        )
    )
    return per_transaction.agg(
        count_if(rules.failed()).alias("failed_count"),
        sum_money("amount", rules.failed()).alias("failed_volume_inr"),
        *_missing_payment_metrics(),
        zero_if_null(F.sum("mismatches")).alias("mismatch_count"),
        sum_money("variance").alias("total_variance_inr"),
        count_if("is_repeat").alias("suspected_duplicates"),
        decimal_divide(F.sum("seconds"), F.sum("timed"), 18, 2).alias(
            "avg_processing_sec"
        ),
        F.max("longest").cast("decimal(18,2)").alias("max_processing_sec"),
        *_validity_percentages(F.sum("valid"), F.sum("records")),
    )


def exposure_summary(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the count and financial exposure per issue type, plus a total row.

    The total counts a record once for each issue it has. Exposure is null for status conflicts
    and duplicates, because their cost can only be determined by review.
    """
    metrics = (
        build_settlement_records(transactions, payments)
        .agg(
            *_missing_payment_metrics(),
            count_if(rules.amounts_differ()).alias("mismatch_count"),
            sum_money(F.abs(rules.variance()), rules.amounts_differ()).alias(
                "variance"
            ),
            count_if(rules.statuses_conflict()).alias("conflicts"),
        )
        .withColumn("duplicates", suspected_duplicate_count(transactions).scalar())
    )
    at_risk = zero_if_null("amount_at_risk_inr")
    variance = zero_if_null("variance")
    issues = [
        ("Missing Payments", col("missing_count"), at_risk),
        ("Amount Mismatches", col("mismatch_count"), variance),
        ("Status Conflicts", col("conflicts"), lit(None)),
        ("Suspected Duplicates", col("duplicates"), lit(None)),
    ]
    issues.append(("Total", sum(count for _, count, _ in issues), at_risk + variance))
    rows = [
        struct(
            lit(issue).alias("issue"),
            count.alias("issue_count"),
            exposure.cast(MONEY_TYPE).alias("exposure_inr"),
        )
        for issue, count, exposure in issues
    ]
    return metrics.select(inline(array(*rows)))


def _missing_payment_metrics() -> list[Column]:
    return [
        count_if(rules.payment_missing()).alias("missing_count"),
        sum_money("amount", rules.payment_missing()).alias("amount_at_risk_inr"),
    ]


def _validity_percentages(valid_count: Column, total_count: Column) -> list[Column]:
    valid_pct = percent(valid_count, total_count)
    return [
        valid_pct.alias("valid_pct"),
        (100 - valid_pct).cast("decimal(5,2)").alias("anomaly_pct"),
    ]
