"""Warehouse lookups of users' transactions and payments for dispute resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from settlebook.operators.records import (
    JOIN_KEY,
    build_settlement_records,
    get_unpaid_transactions,
)
from settlebook.scaling.lookup import bloom_prefilter
from settlebook.schema import PAYMENTS, SUCCESS, TRANSACTIONS
from settlebook.sources.warehouse import Warehouse


def get_user_payment_history(
    warehouse: Warehouse, user_ids: Sequence[str]
) -> DataFrame:
    """Return the given users' transactions, left joined to their payments.

    Row groups containing none of the users are skipped, and payments are prefiltered during the
    scan with a Bloom filter on transaction id. Duplicate user ids are ignored, and each user's
    history is returned in full.
    """
    transactions = warehouse.read(TRANSACTIONS, users=user_ids)
    payments = bloom_prefilter(warehouse.read(PAYMENTS), transactions, [JOIN_KEY])
    return build_settlement_records(transactions, payments).select(
        "user_id",
        JOIN_KEY,
        "created_at",
        "receiver_upi",
        "bank",
        "amount",
        col("status").alias("txn_status"),
        "payment_id",
        "processed_amount",
        "payment_status",
        "processed_at",
    )


def find_likely_dispute_users(warehouse: Warehouse, limit: int = 20) -> list[str]:
    """Return the user ids of the largest successful transactions that have no payment."""
    unpaid = get_unpaid_transactions(
        warehouse.read(TRANSACTIONS, status=SUCCESS), warehouse.read(PAYMENTS)
    )
    return [row.user_id for row in unpaid.orderBy(desc("amount"), JOIN_KEY).take(limit)]
