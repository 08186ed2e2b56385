"""Parsing rules on hand-made values, including the odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import is_missing
from ledgerloom.functions.columns import calendar_columns, with_parsed_fields


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def _parsed(spark, field, values, *names):
    """Parsed columns of lines that hold each value in one raw field."""
    raw = {name: F.lit(None).cast("string") for name in ("Quantity", "UnitPrice", "CustomerID", "InvoiceDate")}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = with_parsed_fields(df.select("i", *[F.col("v").alias(n) if n == field else c.alias(n) for n, c in raw.items()]))
    columns = list(zip(*[tuple(r) for r in rows.orderBy("i").select(*names).collect()]))
    return [list(column) for column in columns]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "N/A", "nan", "NULL", "null", "None", "NaN", "#N/A", "n/a", "<NA>", None, " NA", "na", "", "x"]
    got = _one(spark, is_missing, values)
    assert got == [True] * 11 + [False] * 4


def test_invoice_dates_both_styles(spark):
    values = [
        "1/4/2021 8:05",
        "12/31/2021 23:59",
        "3/5/2023 10:42:17",
        "2023-02-17 09:22:00",
        "2/30/2023 10:00",
        "2023-02-30 10:00:00",
        "2023-02-17 09:22",
        "13/1/2021 10:00",
        "1/4/2021 24:00",
        "NA",
        None,
        "2021-01-04T08:05:00",
    ]
    (got,) = _parsed(spark, "InvoiceDate", values, "_ts")
    assert got[:4] == [
        dt.datetime(2021, 1, 4, 8, 5),
        dt.datetime(2021, 12, 31, 23, 59),
        dt.datetime(2023, 3, 5, 10, 42, 17),
        dt.datetime(2023, 2, 17, 9, 22),
    ]
    assert got[4:] == [None] * 8


def test_invoice_dates_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (got,) = _parsed(spark, "InvoiceDate", ["3/14/2021 2:30"], "_ts")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2021, 3, 14, 2, 30)]


def test_quantity_truncates_toward_zero(spark):
    values = ["3.5", "-2.5", "7", "0", "1.99999", "1O", "", None, "NaN", "99999999999"]
    exact, whole, number = _parsed(spark, "Quantity", values, "_qty", "_qty_int", "_qty_any")
    assert exact[:5] == [Decimal("3.5"), Decimal("-2.5"), Decimal("7"), Decimal("0"), Decimal("2")]
    assert whole == [3, -2, 7, 0, 1, None, None, None, None, None]
    assert exact[5:] == [None] * 5
    assert number[5:] == [None] * 4 + [Decimal("99999999999")]


def test_customer_ids(spark):
    assert _parsed(spark, "CustomerID", ["12345", "12345.0", "17.0", "None", None, "abc"], "_cust")[0] == [
        12345,
        12345,
        17,
        None,
        None,
        None,
    ]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 4),), (dt.date(2024, 12, 29),)], "d date")
    rows = df.select(*calendar_columns("d")).collect()
    assert [tuple(r) for r in rows] == [(20210104, 4, 1, 1, 2021, "Monday"), (20241229, 29, 12, 4, 2024, "Sunday")]
