"""Column-level building blocks.

All of these return plain ``Column`` expressions built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text values that the landed files use for "no value".  They are matched
# exactly (case and surrounding spaces matter), like a missing-value list of a
# CSV reader.  A SQL NULL is always missing as well.
MISSING_TOKENS = ("NA", "N/A", "nan", "NULL", "null", "None", "NaN", "#N/A", "n/a", "<NA>")

# Full English weekday names, Monday first; reports sort weekdays in this order.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Invoice timestamps arrive as month-first US text (M/d/yyyy H:mm, seconds
# optional, no zero padding needed) or as ISO text (yyyy-MM-dd HH:mm:ss).
US_DATETIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

PRICE_TYPE = DecimalType(18, 4)
AMOUNT_TYPE = DecimalType(29, 4)
#: Keeps enough places to truncate a number before it is rounded.
WIDE_TYPE = DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is NULL or one of the missing-value tokens."""
    c = _col(c)
    # A search in one text, since a comparison with each token makes the generated code long.
    # Most values are longer than any token, which is quicker to see.
    short = F.octet_length(c) <= max(map(len, MISSING_TOKENS))
    return c.isNull() | (short & (F.find_in_set(c, F.lit(",".join(MISSING_TOKENS))) > 0))


def null_if_missing(c) -> Column:
    """The text itself, or NULL when it is a missing value."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def date_key(c) -> Column:
    """Calendar day of a date or timestamp as the integer yyyymmdd."""
    c = _col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def weekday_name(c) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(_col(c), "EEEE")


def calendar_columns(c) -> list[Column]:
    """DateKey, Day, Month, Quarter, Year and Weekday of a date or timestamp."""
    c = _col(c)
    return [
        date_key(c).alias("DateKey"),
        F.dayofmonth(c).alias("Day"),
        F.month(c).alias("Month"),
        F.quarter(c).alias("Quarter"),
        F.year(c).alias("Year"),
        weekday_name(c).alias("Weekday"),
    ]


def with_parsed_fields(lines):
    """Adds the typed values of a raw line, each computed once.

    Columns added: ``_qty_any`` (quantity, NULL when missing or not a number),
    ``_qty`` (the same, but NULL beyond an integer), ``_qty_int`` (truncated
    toward zero), ``_price``,
    ``_cust`` (customer number or NULL) and ``_ts`` (invoice timestamp or
    NULL), plus the helper ``_date_style`` ('us', 'iso' or NULL).

    The work is split over projections that each reference the previous
    one's columns.  The optimizer keeps a projection separate when merging
    it would repeat a non-trivial expression, so every regex, split and
    cast runs once per line and the generated code stays small.  Wide decimals
    become integers by way of a long, as Spark casts them to INT through a
    double, which is slow and rounds.
    """
    staged = lines.withColumns(
        {
            "_qty_txt": null_if_missing("Quantity"),
            "_price_txt": null_if_missing("UnitPrice"),
            "_cust_txt": null_if_missing("CustomerID"),
            "_date_style": F.when(F.col("InvoiceDate").rlike(US_DATETIME), F.lit("us")).when(
                F.col("InvoiceDate").rlike(ISO_DATETIME), F.lit("iso")
            ),
        }
    ).withColumns(
        {
            "_qty_dec": F.col("_qty_txt").try_cast(WIDE_TYPE),
            "_price": F.col("_price_txt").try_cast(PRICE_TYPE),
            "_cust": F.col("_cust_txt").try_cast(WIDE_TYPE).try_cast("long").try_cast("int"),
        }
    )
    # The year moves to the front, which makes it a text that Spark casts.
    moved = F.regexp_replace("InvoiceDate", r"^(\d+)/(\d+)/(\d+) ", "$3-$1-$2 ")
    return (
        staged.withColumns(
            {
                "_qty_int": F.col("_qty_dec").try_cast("long").try_cast("int"),
                "_qty_any": F.col("_qty_dec").try_cast(PRICE_TYPE),
                "_ts": F.when(F.col("_date_style").isNotNull(), moved.try_cast("timestamp_ntz")),
            }
        )
        .withColumn("_qty", F.when(F.col("_qty_int").isNotNull(), F.col("_qty_any")))
        .drop("_qty_txt", "_price_txt", "_cust_txt", "_qty_dec")
    )


PARSED_HELPERS = ("_qty", "_qty_any", "_qty_int", "_price", "_cust", "_ts", "_date_style")
