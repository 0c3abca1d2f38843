"""Tests for reading and writing CSV. The malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from settlebook.functions.csv_fields import field_value, split_fields
from settlebook.operators.constraints import cast_to_schema, try_cast_to_schema
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources.csv_files import read_csv, read_csv_text, write_csv
from settlebook.sources.csv_inference import infer_file_schemas, with_inferred_types
from settlebook.sources.csv_lines import parse_lines, read_lines
from tests.support import (
    to_multiset,
    column,
    configured,
    make_df,
    make_export_line_rows,
    make_transactions_df,
    collect_as_dict,
    txn,
)


def export(spark, *lines):
    return make_df(spark, "txn_csv_lines", make_export_line_rows(export=lines))


def test_parses_fields_written_by_stdlib_csv_writer(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"\\ é𝒳\u2028', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['",' * 100_000, *["x"] * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = export(spark, *buffer.getvalue().split("\n")[:-1])
    values_col = transform(split_fields(col("line_text")), field_value).alias("values")
    expected = [[text or None for text in record] for record in records]
    assert column(lines_df.select(values_col), "values") == expected


def test_reports_first_parse_error_per_line(spark):
    expected_errors = {
        ",,,,": None,
        '"","","","",""': None,
        "p,t,9999999999.994,odd status,2024-02-29 23:59:59.999999": None,
        "p,t,1,S": "bad_fields",
        "p,t,x,S,x,": "bad_fields",
        'p,t"t,1,S,': "bad_fields",
        'p,"t"t,1,S,': "bad_fields",
        'p,t,1,S,"': "bad_fields",
        "p,t,9999999999.995,S,": "bad_amount",
        'p,t,"1,250.00",S,never': "bad_amount",
        "p,t,1 ,S,": "bad_amount",
        "p,t,1,S,2023-02-29 00:00:00": "bad_time",
        "p,t,1,S,2024-01-01T00:00:00": "bad_time",
    }
    parsed_df = parse_lines(
        export(spark, "", "payment_id,anything", *expected_errors), PAYMENTS
    )
    assert collect_as_dict(parsed_df, "line_text", "error") == expected_errors


def test_currency_defaults_only_when_column_is_omitted(spark):
    lines_df = export(
        spark, "old,u,,,-1.005,FAILED,,,,,,Town", "new,u,,,-1.005,,FAILED,,,,,,Town"
    )
    parsed_df = parse_lines(lines_df, TRANSACTIONS).select(
        "amount", "currency", "status", "city"
    )
    amount = Decimal("-1.01")
    assert parsed_df.collect() == [
        (amount, "INR", "FAILED", "Town"),
        (amount, None, "FAILED", "Town"),
    ]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    lines_df = export(
        spark,
        "whole,long,time,mixed,empty",
        '-1,1,"2024-01-01 00:00:00",1,',
        f"2,{'9' * 19},,2024-01-01 00:00:00,",
        "this,line,is,short",
    )
    types_df = (
        infer_file_schemas(lines_df)
        .orderBy("column_no")
        .select("inferred_type", "value_count")
    )
    expected = [
        ("bigint", 2),
        ("double", 2),
        ("timestamp", 1),
        ("string", 2),
        ("string", 0),
    ]
    assert types_df.collect() == expected


def test_type_inference_preserves_ids_and_amounts(spark, tmp_path):
    header = ",".join(PAYMENTS.columns)
    (tmp_path / "p.csv").write_text(
        f"{header}\n007,1.50,0.004{'9' * 30},,2024-03-10 02:30:00\n"
    )
    inferred_df = with_inferred_types(read_csv_text(spark, str(tmp_path)), PAYMENTS)
    types = [dtype for _, dtype in inferred_df.dtypes]
    assert types == ["string", "string", "decimal(38,18)", "string", "timestamp_ntz"]
    row = cast_to_schema(inferred_df, PAYMENTS).first()
    assert tuple(row) == ("007", "1.50", 0, None, datetime(2024, 3, 10, 2, 30))


def test_casts_each_column_to_its_inferred_type(spark, tmp_path):
    cases_by_column = {
        "whole": ("7", "-12", "bigint"),
        "padded": ("7", "007", "string"),
        "fraction": ("7", "0.25", "decimal(38,18)"),
        "huge": ("7", "9" * 21, "string"),
        "time": ("", "2024-01-07 12:00:00", "timestamp_ntz"),
        "mixed": ("7", "seven", "string"),
        "empty": ("", "", "string"),
    }
    *rows, expected_types = zip(*cases_by_column.values())
    (tmp_path / "any.csv").write_text(
        "\n".join(map(",".join, [cases_by_column, *rows]))
    )
    inferred_df = with_inferred_types(read_csv_text(spark, str(tmp_path)))
    assert inferred_df.dtypes == list(zip(cases_by_column, expected_types))


def test_try_cast_reports_invalid_values_and_strict_cast_raises(spark, tmp_path):
    lines = [",".join(PAYMENTS.columns), "1,5,ten,,2024-02-30 10:00:00", "2,6,1,,"]
    (tmp_path / "p.csv").write_text("\n".join(lines))
    inferred_df = with_inferred_types(read_csv_text(spark, str(tmp_path)), PAYMENTS)
    assert inferred_df.dtypes[:2] == [
        ("payment_id", "bigint"),
        ("transaction_id", "bigint"),
    ]
    assert collect_as_dict(
        try_cast_to_schema(inferred_df, PAYMENTS), "payment_id", "unconverted"
    ) == {
        "1": "processed_amount: ten; processed_at: 2024-02-30 10:00:00",
        "2": None,
    }
    with pytest.raises(Exception, match="cannot convert processed_amount: ten"):
        cast_to_schema(inferred_df, PAYMENTS).collect()


def test_multiline_read_preserves_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "p.csv").write_text(",".join(PAYMENTS.columns) + '\n"a\nb",t,1,,\n')
    assert (
        read_csv(spark, str(tmp_path), PAYMENTS, multiline=True).first().payment_id
        == "a\nb"
    )


def test_edge_case_values_round_trip(spark, tmp_path):
    texts = [" a ", "a,b", '"', '""', 'a\\"', "\\", "#a", "é𝒳", "null"]
    texts += ["a\nb", "a\r\nb", "a\rb", "\t"]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    ]
    txns_df = make_transactions_df(
        spark, [txn(text, ts, city=text) for text in texts for ts in timestamps]
    )
    path = write_csv(txns_df, str(tmp_path), "export")
    assert to_multiset(read_csv(spark, path, TRANSACTIONS)) == to_multiset(txns_df)


def test_random_special_characters_round_trip_with_column_pruning(spark, tmp_path):
    rng = random.Random(0)

    def make_text():
        return "".join(
            rng.choices('a"",\\ #\n\r\0\x85\u2028\ufeff', k=rng.randint(1, 5))
        )

    txns = [
        txn(make_text(), sender_upi=make_text(), bank=make_text(), city=make_text())
        for _ in range(3000)
    ]
    txns_df = make_transactions_df(spark, txns)
    exported_df = read_csv(spark, write_csv(txns_df, str(tmp_path), "x"), TRANSACTIONS)
    for columns in (txns_df.columns, ["transaction_id", "bank"]):
        assert to_multiset(exported_df.select(columns)) == to_multiset(
            txns_df.select(columns)
        )


def test_read_csv_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "p.csv").write_text(",".join(PAYMENTS.columns) + "\np,t,ten,SUCCESS,\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), PAYMENTS).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "large": [f"line {n}" if n % 7 else "" for n in range(2000)],
        "a+b 100%é": ["a\rb"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
            r.values() for r in make_export_line_rows(**files)
        )
