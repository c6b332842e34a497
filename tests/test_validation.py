"""Rows checked against a made-up typed target: source STRING, id BIGINT required, amount DOUBLE."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from driftload.operators import validate
from landing_rows import COLUMNS_SCHEMA

TARGET = [
    ("t", 1, "source", "STRING", "NULLABLE"),
    ("t", 2, "id", "INT64", "REQUIRED"),
    ("t", 3, "amount", "FLOAT64", None),
]


def check(spark, pairs, target=TARGET):
    rows = spark.createDataFrame(
        [(1, "t", [("source", "t.csv")] + pairs)], "line_no long, output_table string, stamped array<struct<name:string,value:string>>"
    )
    columns = spark.createDataFrame(target, COLUMNS_SCHEMA)
    checked = validate.reject_split(rows, columns).first()
    schema = [(n, t) for n, t in [("source", "STRING"), ("id", "BIGINT"), ("amount", "DOUBLE")]]
    typed = rows.select(*validate.target_row(F.col("stamped"), schema)).first()
    return checked.failure_reason, tuple(typed)


@pytest.mark.parametrize(
    "pairs,reason,row",
    [
        ([("id", "1"), ("amount", "2.5")], None, ("t.csv", 1, 2.5)),
        ([("amount", "2.5"), ("ID", "1")], None, ("t.csv", 1, 2.5)),
        ([("id", "1")], None, ("t.csv", 1, None)),
        ([("id", "1"), ("note", "x")], "unknown_column:note", None),
        ([("id", "1"), ("ID", "2")], "duplicate_column:id", None),
        ([("amount", "2.5")], "missing_required:id", None),
        ([("id", "x")], "bad_value:id", None),
        ([("id", " 1")], "bad_value:id", None),
        ([("id", "")], "bad_value:id", None),
        ([("id", "99999999999999999999")], "bad_value:id", None),
        ([("id", "1"), ("amount", "1,234.50")], "bad_value:amount", None),
        ([("id", "1"), ("amount", "-1.5e3")], None, ("t.csv", 1, -1500.0)),
    ],
)
def test_reject_rules(spark, pairs, reason, row):
    got_reason, got_row = check(spark, pairs)
    assert got_reason == reason
    if row is not None:
        assert got_row == row


def test_first_failing_rule_wins(spark):
    # Unknown column comes before a bad value and a missing required column.
    assert check(spark, [("extra", "1"), ("amount", "x")])[0] == "unknown_column:extra"


@pytest.mark.parametrize(
    "sql_type,good,bad",
    [
        ("BOOLEAN", ["true", "FALSE", "True"], ["1", "yes", " true"]),
        ("DATE", ["2026-02-28"], ["2026-02-30", "28/02/2026", "2026-2-28"]),
        ("TIMESTAMP", ["2026-11-03T10:00:00Z", "2026-11-03 10:00:00", "2026-11-03T10:00:00.123456+01:00"],
         ["2026-11-03", "03/11/2026 10:00", "2026-11-03T25:00:00Z"]),
        ("DECIMAL(38,9)", ["12.50", "-3"], ["12,50", "12.50 EUR"]),
    ],
)
def test_type_rules(spark, sql_type, good, bad):
    from driftload.functions import types

    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(types.converts(F.col("v"), F.lit(sql_type))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_conversions(spark):
    from driftload.functions import types

    df = spark.createDataFrame([("2026-11-03T10:00:00+01:00", "TRUE", "2026-02-28", "12.5")], "ts string, b string, d string, n string")
    row = df.select(
        types.convert(F.col("ts"), "TIMESTAMP"), types.convert(F.col("b"), "BOOLEAN"),
        types.convert(F.col("d"), "DATE"), types.convert(F.col("n"), "DECIMAL(38,9)"),
    ).first()
    assert tuple(row) == (dt.datetime(2026, 11, 3, 9, 0), True, dt.date(2026, 2, 28), Decimal("12.500000000"))


def test_descriptor_problems(spark):
    columns = spark.createDataFrame(
        [("a", 1, "x", "STRING", None), ("a", 2, "X", "int64", "required"), ("a", 4, "y", "JSON", "OPTIONAL"), ("b", 1, "z", "DATE", "NULLABLE")],
        COLUMNS_SCHEMA,
    )
    got = [tuple(r) for r in validate.descriptor_problems(columns).collect()]
    assert len(got) == 4 and set(got) == {
        ("a", 2, "X", "duplicate_name"), ("a", 4, "y", "unknown_type"), ("a", 4, "y", "bad_mode"), ("a", None, None, "ordinal_gap"),
    }
