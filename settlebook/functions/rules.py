"""The single source of truth for business rules.

Rules reference the column names in the transaction and payment schemas. A *record* is a transaction
joined to at most one of its payments; ``has_payment`` indicates whether a payment matched.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from settlebook.functions.numbers import zero_if_null
from settlebook.functions.times import interval_literal
from settlebook.schema import FAILED, PENDING, SUCCESS

# Thresholds in seconds for duplicate charges and for moderate and high settlement delays.
DUPLICATE_WINDOW_S = 300
MODERATE_DELAY_S = 30
HIGH_DELAY_S = 60

# Reconciliation status labels.
MISSING_PAYMENT = "Missing Payment"
AMOUNT_MISMATCH = "Amount Mismatch"
FAILED_TRANSACTION = "Failed Transaction"
PENDING_NO_RECORD = "Pending — No Record"
STATUS_CONFLICT = "Status Conflict"
VALID = "Valid"

CONFLICT_ALERT = "CRITICAL: Status Conflict"


@dataclass(frozen=True)
class ClassLabels:
    """Report-specific pending and conflict labels. ``pending=None`` disables the pending rule."""

    pending: str | None
    conflict: str


SUMMARY_LABELS = ClassLabels(PENDING_NO_RECORD, STATUS_CONFLICT)
REPORT_LABELS = ClassLabels(
    "Pending — No Payment Record", "Status Conflict — Txn Success / Payment Failed"
)
COMPACT_LABELS = ClassLabels(None, STATUS_CONFLICT)


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching rule."""
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def succeeded() -> Column:
    return col("status") == SUCCESS


def failed() -> Column:
    return col("status") == FAILED


def pending() -> Column:
    return col("status") == PENDING


def payment_succeeded() -> Column:
    return col("payment_status") == SUCCESS


def payment_failed() -> Column:
    return col("payment_status") == FAILED


def payment_missing() -> Column:
    """Check whether a successful transaction has no payment record from the processor."""
    return succeeded() & ~col("has_payment")


def amounts_differ() -> Column:
    """Check whether the charged and processed amounts are both non-null and differ."""
    return col("amount") != col("processed_amount")


def statuses_conflict() -> Column:
    """Check whether the transaction succeeded but the processor reports a failed payment."""
    return succeeded() & payment_failed()


def variance() -> Column:
    """Return the charged amount minus the settled amount. A null settled amount counts as zero."""
    return col("amount") - zero_if_null("processed_amount")


def settlement_interval() -> Column:
    """Return the signed interval from transaction creation to settlement."""
    return col("processed_at") - col("created_at")


def reconciliation_status(
    labels: ClassLabels = SUMMARY_LABELS, mismatch: Column | None = None
) -> Column:
    """Return a record's reconciliation status. 'Valid' means only that no rule matched.

    Pass ``mismatch`` for aggregated rows, which have no single pair of amounts to compare.
    """
    rules = [
        (payment_missing(), MISSING_PAYMENT),
        (amounts_differ() if mismatch is None else mismatch, AMOUNT_MISMATCH),
        (failed(), FAILED_TRANSACTION),
        (pending() & col("payment_status").isNull(), labels.pending),
        (statuses_conflict(), labels.conflict),
    ]
    enabled_rules = [(condition, label) for condition, label in rules if label]
    return first_match(enabled_rules, VALID).alias("reconciliation_status")


def delay_category(
    moderate_s: float = MODERATE_DELAY_S, high_s: float = HIGH_DELAY_S
) -> Column:
    """Categorize a record's settlement delay. Null and negative delays are 'Normal'."""
    delay = settlement_interval()
    limits = {"High Delay": high_s, "Moderate Delay": moderate_s}
    return first_match(
        ((delay > interval_literal(limit), label) for label, limit in limits.items()),
        "Normal",
    )
