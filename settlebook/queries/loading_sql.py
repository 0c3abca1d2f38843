"""DuckDB SQL equivalents of the ``loading`` queries."""

from settlebook.queries.shared_sql import (
    VALID_STATUSES,
    sum_amount,
    record_class,
    records,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_FIELDS = f"""
    CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
        nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
    ] END"""
_NUMBER_PATTERN = r"-?\d+(\.\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _time(column: str) -> str:
    is_well_formed = (
        f"regexp_full_match({column}, '{_TIMESTAMP_PATTERN}') AND {column} >= '0001'"
    )
    return f"if({is_well_formed}, try_cast({column} AS TIMESTAMP), NULL)"


def _build_parse_query(
    lines_table: str,
    columns: str,
    amount_col: str,
    timestamp_col: str,
    fields_expr: str = "fields",
) -> str:
    column_names = columns.replace(",", " ").split()
    cast_aliases = {amount_col: "number", timestamp_col: "moment"}
    select_exprs = [
        f"if(error IS NULL, {cast_aliases.get(name, name)}, NULL) AS {name}"
        for name in column_names
    ]
    return f"""(
        WITH split AS (
            SELECT *, {_FIELDS} AS fields FROM {lines_table}
            WHERE line_text <> '' AND NOT starts_with(line_text, '{column_names[0]},')
        ), named AS (
            SELECT file_name, line_no, {fields_expr} AS f,
                   {", ".join(f"f[{n}] AS {name}" for n, name in enumerate(column_names, 1))}
            FROM split
        ), checked AS (
            SELECT *, {_time(timestamp_col)} AS moment,
                   if(regexp_full_match({amount_col}, '{_NUMBER_PATTERN}'),
                      try_cast(round(try_cast(
                          regexp_extract({amount_col}, '[^.]+(?:[.].{{1,3}})?') AS DECIMAL(38,3)), 2)
                          AS DECIMAL(12,2)),
                      NULL) AS number,
                   CASE WHEN len(f) IS DISTINCT FROM {len(column_names)} THEN 'bad_fields'
                        WHEN {amount_col} IS NOT NULL AND number IS NULL THEN 'bad_amount'
                        WHEN {timestamp_col} IS NOT NULL AND moment IS NULL THEN 'bad_time' END AS error
            FROM named
        )
        SELECT file_name, line_no, {", ".join(select_exprs)}, error FROM checked)"""


_TRANSACTION_COLUMNS = """
    transaction_id, user_id, sender_upi, receiver_upi, amount, currency, status, upi_app, bank,
    category, created_at, device_type, city"""
_PAYMENT_COLUMNS = (
    "payment_id, transaction_id, processed_amount, payment_status, processed_at"
)

_PARSED_TRANSACTIONS = _build_parse_query(
    "txn_csv_lines",
    _TRANSACTION_COLUMNS,
    "amount",
    "created_at",
    "if(len(fields) = 12, fields[:5] || ['INR'] || fields[6:], fields)",
)
_PARSED_PAYMENTS = _build_parse_query(
    "payment_csv_lines", _PAYMENT_COLUMNS, "processed_amount", "processed_at"
)

_IS_VALID_TRANSACTION = f"""
    transaction_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    AND abs(round(amount, 2)) < 10000000000
    AND coalesce(status IN {VALID_STATUSES}, true)
    AND greatest(length(transaction_id), length(user_id), length(upi_app), length(bank),
                 length(category), length(city)) <= 50
    AND greatest(0, length(sender_upi), length(receiver_upi)) <= 100
    AND greatest(0, length(currency)) <= 3 AND greatest(0, length(device_type)) <= 20"""
_IS_VALID_PAYMENT = f"""
    payment_id IS NOT NULL AND greatest(length(payment_id), length(transaction_id)) <= 50
    AND coalesce(abs(round(processed_amount, 2)) < 10000000000, true)
    AND coalesce(payment_status IN {VALID_STATUSES}, true)"""

LOADED_TRANSACTIONS = f"""(
    SELECT {_TRANSACTION_COLUMNS} FROM {_PARSED_TRANSACTIONS} WHERE {_IS_VALID_TRANSACTION}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1)"""
LOADED_PAYMENTS = f"""(
    SELECT {_PAYMENT_COLUMNS} FROM {_PARSED_PAYMENTS}
    WHERE {_IS_VALID_PAYMENT} AND (
        transaction_id IS NULL
        OR transaction_id IN (SELECT transaction_id FROM {LOADED_TRANSACTIONS}))
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY file_name, line_no) = 1)"""

_CONFORM_TEMPLATE = """
SELECT * EXCLUDE (received_at, fitted) REPLACE (fitted AS {amount}),
       if(fitted IS NULL, '{amount}: ' || {amount}, NULL) AS unconverted
FROM (SELECT *, try_cast(round({amount}, 2) AS DECIMAL(12,2)) AS fitted FROM {feed})"""

TRANSACTIONS_TABLE = _CONFORM_TEMPLATE.format(feed="raw_txns", amount="amount")

PAYMENTS_TABLE = _CONFORM_TEMPLATE.format(
    feed="raw_payments", amount="processed_amount"
)

LOAD_ROW_COUNTS = """
SELECT unnest(['transactions', 'payments']) AS tbl,
       unnest([(SELECT count(*) FROM gateway_txns), (SELECT count(*) FROM payments)])
           AS row_count"""

TABLE_REPLACE = "SELECT * FROM payments"

PARSE_TRANSACTION_CSV = f"SELECT * FROM {_PARSED_TRANSACTIONS}"

PARSE_PAYMENT_CSV = f"SELECT * FROM {_PARSED_PAYMENTS}"

INFER_CSV_SCHEMAS = rf"""
WITH lines AS (
    SELECT 'transactions' AS tbl, * FROM txn_csv_lines
    UNION ALL SELECT 'payments', * FROM payment_csv_lines
), headers AS (
    SELECT tbl, file_name, line_text AS header, string_split(line_text, ',') AS names
    FROM lines WHERE line_no = 1
), evidence AS (
    SELECT tbl, file_name, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
    FROM (SELECT *, {_FIELDS} AS fields FROM lines) JOIN headers USING (tbl, file_name)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
), named AS (
    SELECT tbl, file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers
)
SELECT tbl, file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'double'
            WHEN count({_time("cell")}) = count(cell) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM named LEFT JOIN evidence USING (tbl, file_name, column_no)
GROUP BY ALL"""

LOAD_TABLES_FROM_CSV = f"""
SELECT 'transactions' AS tbl, count(*) AS row_count,
       (SELECT count(*) FROM {_PARSED_TRANSACTIONS}) - count(*) AS rejected_count,
       {sum_amount("amount")} AS total_amount
FROM {LOADED_TRANSACTIONS}
UNION ALL
SELECT 'payments', count(*), (SELECT count(*) FROM {_PARSED_PAYMENTS}) - count(*),
       {sum_amount("processed_amount")}
FROM {LOADED_PAYMENTS}"""

_UNCHECKED_RECORDS = records(
    f"(SELECT {_TRANSACTION_COLUMNS} FROM {_PARSED_TRANSACTIONS} WHERE error IS NULL)",
    f"(SELECT {_PAYMENT_COLUMNS} FROM {_PARSED_PAYMENTS} WHERE error IS NULL)",
)
INFERRED_LOAD_AND_RECONCILE = f"""
SELECT transaction_id, user_id, amount AS txn_amount, processed_amount, status AS txn_status,
       payment_status, {record_class(pending="Valid")} AS reconciliation_status
FROM {_UNCHECKED_RECORDS}"""

WRITE_TABLE_LAYOUT = f"""
SELECT tbl, date_trunc('month', moment)::DATE AS month_start, status, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_transactions, {sum_amount("amount")} AS total_amount
FROM (
    SELECT 'transactions' AS tbl, created_at AS moment, status, transaction_id, amount
    FROM gateway_txns
    UNION ALL
    SELECT 'payments', processed_at, payment_status, transaction_id, processed_amount FROM payments)
GROUP BY ALL"""

_ROUNDED_FEED = "(SELECT * REPLACE (round(amount, 2) AS amount) FROM raw_txns)"

EXPORT_CLEANED_TRANSACTIONS = f"""
SELECT transaction_id, user_id, amount::DECIMAL(12,2) AS amount, status, created_at
FROM {_ROUNDED_FEED}
WHERE {_IS_VALID_TRANSACTION}
  AND '' NOT IN (transaction_id, user_id) AND amount > 0 AND status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC NULLS LAST, status DESC, amount DESC, created_at DESC, user_id DESC
) = 1"""

MERGE_TRANSACTION_FEED = f"""
WITH winners AS (
    SELECT * FROM {_ROUNDED_FEED} WHERE {_IS_VALID_TRANSACTION}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC, created_at DESC
    ) = 1)
SELECT transaction_id, status, amount::DECIMAL(12,2) AS amount, created_at,
       if(transaction_id IN (SELECT transaction_id FROM gateway_txns), 'updated', 'inserted')
           AS action
FROM winners
UNION ALL
SELECT transaction_id, status, amount, created_at, 'kept'
FROM gateway_txns ANTI JOIN winners USING (transaction_id)"""

MERGE_PAYMENT_FEED = f"""
WITH winners AS (
    SELECT * EXCLUDE (received_at)
    FROM (SELECT * REPLACE (round(processed_amount, 2) AS processed_amount) FROM raw_payments)
    WHERE {_IS_VALID_PAYMENT} AND (
        transaction_id IS NULL
        OR transaction_id IN (
            SELECT transaction_id FROM gateway_txns UNION SELECT transaction_id FROM raw_txns))
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY received_at DESC NULLS LAST, payment_status DESC NULLS LAST,
                 processed_amount DESC NULLS LAST, processed_at DESC NULLS LAST,
                 transaction_id DESC NULLS LAST
    ) = 1)
SELECT * REPLACE (processed_amount::DECIMAL(12,2) AS processed_amount),
       if(payment_id IN (SELECT payment_id FROM payments), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM payments ANTI JOIN winners USING (payment_id)"""
