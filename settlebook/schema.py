"""Schema definitions for the transactions and payments tables."""

from __future__ import annotations

from dataclasses import dataclass

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"
STATUSES = (SUCCESS, FAILED, PENDING)

TEXT = "string"
TIME = "timestamp_ntz"
AMOUNT = "decimal(12,2)"
FEED_AMOUNT = "decimal(18,4)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``length`` is the maximum string length in characters."""

    name: str
    type: str = TEXT
    length: int | None = None
    required: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema and the names of its key, amount, status and timestamp columns."""

    name: str
    fields: tuple[Field, ...]
    key: str
    amount: str
    status: str
    time: str

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == TEXT]

    @property
    def ddl(self) -> str:
        """The DDL schema of the loaded table."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def feed_ddl(self) -> str:
        """The DDL schema of the raw feed, with a wider amount type and a ``received_at`` column."""
        return f"{self.ddl.replace(AMOUNT, FEED_AMOUNT)}, received_at {TIME}"


TRANSACTIONS = Table(
    name="transactions",
    fields=(
        Field("transaction_id", length=50, required=True),
        Field("user_id", length=50, required=True),
        Field("sender_upi", length=100),
        Field("receiver_upi", length=100),
        Field("amount", AMOUNT, required=True),
        Field("currency", length=3, default="INR"),
        Field("status", length=20),
        Field("upi_app", length=50),
        Field("bank", length=50),
        Field("category", length=50),
        Field("created_at", TIME, required=True),
        Field("device_type", length=20),
        Field("city", length=50),
    ),
    key="transaction_id",
    amount="amount",
    status="status",
    time="created_at",
)

PAYMENTS = Table(
    name="payments",
    fields=(
        Field("payment_id", length=50, required=True),
        Field("transaction_id", length=50),
        Field("processed_amount", AMOUNT),
        Field("payment_status", length=20),
        Field("processed_at", TIME),
    ),
    key="payment_id",
    amount="processed_amount",
    status="payment_status",
    time="processed_at",
)
