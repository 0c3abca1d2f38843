"""Small, low-cardinality test tables with frequent ties, boundary values, nulls and duplicates.

All data, including the malformed CSV text, is synthetic.
"""

import random
from datetime import datetime, timedelta

from settlebook.schema import PAYMENTS, TRANSACTIONS
from tests.support import make_export_line_rows, make_payment, rupees, txn

# Month ends, cutoffs, the epoch and the hours skipped or repeated by DST transitions.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 58),
    datetime(2023, 10, 31, 23, 58),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 7, 59),
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 10, 2, 58),
    datetime(2024, 10, 31, 23, 59),
    datetime(2024, 11, 30, 23, 59),
    datetime(2024, 12, 31, 23, 59),
    datetime(2025, 1, 24),
    datetime(2025, 1, 28, 19, 59),
    datetime(2025, 1, 31, 23, 59),
    datetime(2025, 2, 3, 5),
]
GAP_SECONDS = [
    0,
    0,
    0.000001,
    0.005,
    30,
    30.001,
    60,
    60.000001,
    120,
    299.6,
    299.999999,
    300,
    600,
    3600,
]
STATUSES = ["SUCCESS"] * 5 + ["FAILED"] * 2 + ["PENDING"] * 2 + [None]
INVALID_STATUSES = ["", " success ", "Failed", "REVERSED", "X" * 21]
AMOUNTS = ["100"] * 6 + [
    "149",
    "149",
    "0",
    "-5",
    "999.99",
    "1000",
    "50000",
    "9999999999.99",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0.004",
    "0.005",
    "-0.005",
    "100.004",
    "9999999999.995",
    "99999999999999.9999",
]
NAMES = [
    "Alpha",
    "Alpha",
    "alpha",
    "Alpha ",
    "Bé",
    "Bé",
    'a,"b"',
    "\\\r",
    "𝒳" * 20,
    "",
    None,
]

AMOUNT_TEXTS = [
    "007",
    "1.005",
    "-1.005",
    "1.",
    ".5",
    "+1",
    "1e3",
    " 1",
    "1,250.00",
    "१२",
    "9" * 45,
]
TIME_TEXTS = [
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T10:00:00",
    "2024-1-1 10:00:00",
    "2024-01-01 10:00:00.",
    "2024-01-01 10:00:00.1234567",
    "0000-01-01 10:00:00",
    "2024-01-01",
]


def generate_edge_case_tables(seed, size=400):
    """Generate rows for all six input tables."""
    rng = random.Random(seed)
    transactions = [_generate_transaction(rng, f"T{n}") for n in range(size)]
    payments = _generate_payments(rng, transactions, "P")
    feed_txns = [
        _generate_transaction(rng, f"T{n}") for n in range(size * 3 // 4, size * 3 // 2)
    ]
    export_txns = [_generate_transaction(rng, f"{n:03}") for n in range(size // 2)]
    return {
        "gateway_txns": transactions,
        "payments": payments,
        "raw_txns": _generate_feed(rng, feed_txns, TRANSACTIONS),
        "raw_payments": _generate_feed(
            rng, _generate_payments(rng, feed_txns, "Q") + payments[:30], PAYMENTS
        ),
        "txn_csv_lines": _generate_exports(rng, export_txns, TRANSACTIONS),
        "payment_csv_lines": _generate_exports(
            rng, _generate_payments(rng, export_txns, "R"), PAYMENTS
        ),
    }


def _generate_transaction(rng, transaction_id):
    rare_user = f"u{rng.randrange(40)}"
    regular_user = f"v{rng.randrange(9)}"
    user = rng.choice(["busy", "busy", "Busy", "", rare_user, regular_user])
    string_columns = (
        "receiver_upi",
        "upi_app",
        "bank",
        "category",
        "device_type",
        "city",
    )
    return txn(
        transaction_id,
        rng.choice(BASE_TIMESTAMPS)
        + timedelta(seconds=rng.choice(GAP_SECONDS) + rng.choice([0, 0, 300])),
        rng.choice(AMOUNTS),
        rng.choice(STATUSES * 5 + INVALID_STATUSES[:3]),
        user,
        sender_upi=rng.choice(
            [None, "", f"{user}@x", f"{user}@x", f"{rng.randrange(70)}@x"]
        ),
        currency=rng.choice(["INR", "USD", None]),
        **{column: rng.choice(NAMES) for column in string_columns},
    )


def _generate_payments(rng, transactions, prefix):
    rows = []
    for index, charge in enumerate(transactions):
        amount = charge["amount"]
        for _ in range(
            len(transactions) // 3 if index == 0 else rng.choice([0, 0, 1, 1, 2, 3])
        ):
            gap = rng.choice([*GAP_SECONDS, -0.005, -3600, 3600.001, 4e6, -4e6])
            settled_amounts = [amount] * 6 + [
                None,
                0,
                round(amount / 2, 2),
                amount - rupees("0.01"),
                98,
            ]
            rows.append(
                make_payment(
                    f"{prefix}{len(rows)}",
                    rng.choice(
                        [charge["transaction_id"]] * 7 + [None, None, "unknown"]
                    ),
                    rng.choice(
                        [charge["created_at"] + timedelta(seconds=gap)] * 9 + [None]
                    ),
                    rng.choice(settled_amounts),
                    rng.choice(STATUSES * 5 + INVALID_STATUSES[:3]),
                )
            )
    return rows


def _corrupt_row(rng, row, table):
    column = rng.choice([*table.columns, table.key, table.amount, table.status])
    values_by_column = {
        table.amount: [rupees(amount) for amount in EDGE_CASE_AMOUNTS],
        table.status: INVALID_STATUSES + STATUSES,
        table.time: [None, datetime(1970, 1, 1)],
    }
    string_values = [None, "", f" {row[column]}", "𝒳" * 50, "x" * 51, "x" * 101]
    return {**row, column: rng.choice(values_by_column.get(column, string_values))}


def _with_duplicates(rng, rows, table):
    duplicated = [row for row in rows for _ in range(rng.choice([1, 1, 2, 3]))] + rows[
        :1
    ] * 40
    rng.shuffle(duplicated)
    return [
        _corrupt_row(rng, row, table) if rng.random() < 0.4 else row
        for row in duplicated
    ]


def _generate_feed(rng, rows, table):
    arrival_times = [None, *BASE_TIMESTAMPS[-2:]]
    feed_rows = _with_duplicates(rng, rows, table)
    return [{**row, "received_at": rng.choice(arrival_times)} for row in feed_rows]


def _generate_exports(rng, rows, table):
    legacy_columns = [column for column in table.columns if column != "currency"]
    layouts = {
        "a": table.columns,
        "B": table.columns,
        "old one": legacy_columns,
        "quoted": table.columns,
    }
    files = {file_name: [",".join(columns)] for file_name, columns in layouts.items()}
    for row in _with_duplicates(rng, rows, table):
        file_name = rng.choice(list(layouts))
        if file_name != "a" and rng.random() < 0.15:
            row = {**row, table.amount: rng.choice(AMOUNT_TEXTS)}
        if file_name != "a" and rng.random() < 0.15:
            row = {**row, table.time: rng.choice(TIME_TEXTS)}
        line = ",".join(
            _format_csv_field(row[column], file_name == "quoted")
            for column in layouts[file_name]
        )
        offset = rng.randrange(len(line))
        corrupt_lines = [
            "",
            files[file_name][0],
            line[:offset],
            f"{line},",
            f'{line[:offset]}"{line[offset:]}',
            " ",
        ]
        files[file_name].append(
            rng.choice(corrupt_lines) if rng.random() < 0.15 else line
        )
    return make_export_line_rows(
        **files, header_only=[",".join(table.columns)], blank=[""]
    )


def _format_csv_field(value, always_quote):
    text = "" if value is None else str(value)
    if always_quote or "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text
