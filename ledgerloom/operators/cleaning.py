"""Cleaning of raw invoice lines into typed lines.

The steps run in a fixed order: defaults for missing customer numbers
and descriptions, type coercion, the signed line amount (computed from the
exact quantity before it is truncated to an integer) and the invoice
timestamp.  No row is dropped and nothing is trimmed or case-folded; every
step is a projection, so cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_missing, null_if_missing
from ledgerloom.functions.columns import AMOUNT_TYPE, PARSED_HELPERS, with_parsed_fields
from ledgerloom.operators.validation import accepted_lines, line_is_bad
from ledgerloom.schemas import CLEAN_COLUMNS, DEFAULT_CUSTOMER_ID, DEFAULT_DESCRIPTION


def fill_defaults(lines: DataFrame) -> DataFrame:
    """Missing CustomerID becomes '-1', missing Description 'unknown product'.

    The other fields stay raw text; present values are kept unchanged.
    """
    return lines.withColumns(
        {
            "CustomerID": F.when(is_missing("CustomerID"), F.lit(str(DEFAULT_CUSTOMER_ID))).otherwise(
                F.col("CustomerID")
            ),
            "Description": F.when(is_missing("Description"), F.lit(DEFAULT_DESCRIPTION)).otherwise(
                F.col("Description")
            ),
        }
    )


def coerce_types(lines: DataFrame) -> DataFrame:
    """Cast raw text to the cleaned types.

    Quantity is truncated toward zero, CustomerID goes through a decimal so
    '12345.0' reads as 12345, UnitPrice is DECIMAL(18,4); codes stay text.
    Missing tokens become NULL first.
    """
    parsed = with_parsed_fields(lines)
    return parsed.withColumns(
        {
            "InvoiceNo": null_if_missing("InvoiceNo"),
            "StockCode": null_if_missing("StockCode"),
            "Quantity": F.col("_qty_int"),
            "UnitPrice": F.col("_price"),
            "CustomerID": F.col("_cust"),
        }
    ).drop(*PARSED_HELPERS)


def add_sales_amount(lines: DataFrame) -> DataFrame:
    """Adds quantity_value, unit_price and the exact signed SalesAmount.

    Only lines whose Quantity text is a number are kept; the amount is NULL
    when the price is missing or unreadable.
    """
    parsed = with_parsed_fields(lines).filter(F.col("_qty_any").isNotNull())
    return parsed.withColumns(
        {
            "quantity_value": F.col("_qty_any"),
            "unit_price": F.col("_price"),
            "SalesAmount": (F.col("_qty_any") * F.col("_price")).cast(AMOUNT_TYPE),
        }
    ).drop(*PARSED_HELPERS)


def parse_invoice_date(lines: DataFrame) -> DataFrame:
    """Adds InvoiceDate_ts (TIMESTAMP_NTZ, NULL when unparseable) and parse_ok."""
    parsed = with_parsed_fields(lines)
    return parsed.withColumns(
        {"InvoiceDate_ts": F.col("_ts"), "parse_ok": F.col("_ts").isNotNull()}
    ).drop(*PARSED_HELPERS)


def clean_lines(lines: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Typed, defaulted lines with their amount, for lines already validated.

    Columns: the cleaned columns plus ``keep`` (landed_at by default, which
    orders first appearances).
    """
    parsed = with_parsed_fields(lines)
    description = F.when(is_missing("Description"), F.lit(DEFAULT_DESCRIPTION)).otherwise(F.col("Description"))
    return parsed.select(
        "file_name",
        "line_no",
        *keep,
        F.col("InvoiceNo"),
        F.col("StockCode"),
        description.alias("Description"),
        F.col("_qty_int").alias("Quantity"),
        F.col("_ts").alias("InvoiceDate"),
        F.col("_price").alias("UnitPrice"),
        # A number that cannot be read is NULL: its buyer is unknown, not anonymous.
        F.when(is_missing("CustomerID"), F.lit(DEFAULT_CUSTOMER_ID)).otherwise(F.col("_cust")).alias("CustomerID"),
        null_if_missing("Country").alias("Country"),
        (F.col("_qty") * F.col("_price")).cast(AMOUNT_TYPE).alias("SalesAmount"),
    )


def clean_sales(lines: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Validate by file, then clean every line of the accepted files."""
    return clean_lines(accepted_lines(lines), keep)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines of all files and ``_bad``: whether the line rejects its file."""
    return clean_lines(lines, ("landed_at", line_is_bad().alias("_bad")))


def without_rejected(judged: DataFrame) -> DataFrame:
    """The rows of files in which no row is ``_bad``; ``judged`` is read twice."""
    rejected = judged.where("_bad").select("file_name").distinct()
    return judged.join(rejected, "file_name", "left_anti").drop("_bad")


def clean_sales_columns(clean: DataFrame) -> DataFrame:
    return clean.select(*CLEAN_COLUMNS)
