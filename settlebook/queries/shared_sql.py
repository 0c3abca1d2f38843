"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over speed and use none of the library's code, so they validate it
independently. DuckDB's division returns doubles, so quotients here use integer arithmetic instead.
"""

VALID_STATUSES = "('SUCCESS', 'FAILED', 'PENDING')"
IS_SUCCESS = "status = 'SUCCESS'"
IS_FAILED = "status = 'FAILED'"
IS_PENDING = "status = 'PENDING'"


def count_where(condition: str) -> str:
    return f"count(CASE WHEN {condition} THEN 1 END)"


def sum_amount(amount: str, condition: str = "true") -> str:
    return f"sum(CASE WHEN {condition} THEN {amount} END)::DECIMAL(28,2)"


def rounded_divide(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build a SQL division rounded half away from zero. The dividend's scale may be up to 12."""
    numerator = f"replace(abs({dividend})::DECIMAL(38,12)::VARCHAR, '.', '')::HUGEINT"
    denominator = f"(nullif({divisor}, 0)::HUGEINT * {10 ** (12 - scale)})"
    unscaled = (
        f"sign({dividend}) * ((2 * {numerator} + {denominator}) // (2 * {denominator}))"
    )
    return f"(({unscaled})::DECIMAL(24,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percentage(part: str, total: str, scale: int = 2) -> str:
    return rounded_divide(f"100 * {part}", total, 3 + scale, scale)


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start}))::DECIMAL(24,0) * 0.000001)::DECIMAL(18,6)"


def whole_days_between(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start})) // 86400000000)::INTEGER"


def record_class(
    pending: str = "Pending — No Record", conflict: str = "Status Conflict"
) -> str:
    """Build the reconciliation status expression. ``paid`` is null when no payment matched."""
    return f"""
        CASE WHEN {IS_SUCCESS} AND paid IS NULL THEN 'Missing Payment'
             WHEN amount <> processed_amount THEN 'Amount Mismatch'
             WHEN {IS_FAILED} THEN 'Failed Transaction'
             WHEN {IS_PENDING} AND payment_status IS NULL THEN '{pending}'
             WHEN {IS_SUCCESS} AND payment_status = 'FAILED' THEN '{conflict}'
             ELSE 'Valid' END"""


def records(
    transactions: str = "gateway_txns", payments: str = "payments", how: str = "LEFT"
) -> str:
    flagged_payments = f"(SELECT *, true AS paid FROM {payments})"
    return f"(SELECT * FROM {transactions} {how} JOIN {flagged_payments} USING (transaction_id))"


def class_totals(records_sql: str) -> str:
    return f"""
        SELECT {record_class()} AS reconciliation_status, count(*) AS record_count,
               {sum_amount("amount")} AS total_amount_inr
        FROM {records_sql} GROUP BY ALL"""


AS_OF = "TIMESTAMP '2025-02-01'"
FAILURE_COUNT = count_where(IS_FAILED)
FAILURE_RATE = percentage(FAILURE_COUNT, "count(*)")
PROCESSING_SECONDS = seconds("created_at", "processed_at")

RECORDS = records()
MATCHED_PAIRS = records(how="INNER")
UNSETTLED_TRANSACTIONS = (
    f"(FROM gateway_txns ANTI JOIN payments USING (transaction_id) WHERE {IS_SUCCESS})"
)
MISMATCHES = f"(SELECT * FROM {MATCHED_PAIRS} WHERE amount <> processed_amount)"
CONFLICTS = (
    f"(SELECT * FROM {MATCHED_PAIRS} WHERE {IS_SUCCESS} AND payment_status = 'FAILED')"
)

SEQUENCED_TRANSACTIONS = """(
    SELECT *, lag(created_at) OVER charge AS before_at, lead(created_at) OVER charge AS after_at,
           lag(transaction_id) OVER charge AS before_id
    FROM gateway_txns
    WINDOW charge AS (PARTITION BY user_id, amount ORDER BY created_at, transaction_id))"""
IS_DUPLICATE = "coalesce(created_at < before_at + INTERVAL 300 SECOND, false)"
DUPLICATE_TRANSACTIONS = (
    f"(SELECT * FROM {SEQUENCED_TRANSACTIONS} WHERE {IS_DUPLICATE})"
)
