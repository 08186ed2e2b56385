"""The batch star schema: date, product and customer dimensions and facts.

Business keys are pairs compared as exact text: a stock code under two
descriptions is two products, a customer seen in two countries is two
customers, and a NULL country matches a NULL country.  Surrogate keys run
1..N in order of first appearance, or continue a stored dimension's keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import calendar_columns
from ledgerloom.operators.keys import assign_surrogate_keys, extend_dimension, null_safe_match
from ledgerloom.schemas import CUSTOMER_KEY, PRODUCT_KEY


class Star(NamedTuple):
    """One fact table and its three dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame


class MemberLines(NamedTuple):
    """Lines that hold every day, product and customer of a batch."""

    dates: DataFrame
    products: DataFrame
    customers: DataFrame


def dim_timestamp(clean: DataFrame) -> DataFrame:
    """Date table at timestamp grain: one row per distinct InvoiceDate.

    FullDate is the timestamp itself, so several rows can share a DateKey.
    This is the layout of the exported date file.
    """
    ts = F.col("InvoiceDate")
    cal = calendar_columns(ts)
    return clean.select("InvoiceDate").distinct().select(
        "InvoiceDate", cal[0], ts.alias("FullDate"), *cal[1:]
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Warehouse date dimension: one row per calendar day with a line."""
    day = F.col("FullDate")
    cal = calendar_columns(day)
    return (
        clean.select(F.to_date("InvoiceDate").alias("FullDate"))
        .distinct()
        .select(cal[0], day, *cal[1:])
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Distinct (StockCode, Description) pairs keyed 1..N by first appearance."""
    return assign_surrogate_keys(clean, PRODUCT_KEY, "ProductKey").select("ProductKey", *PRODUCT_KEY)


def dim_customer(clean: DataFrame) -> DataFrame:
    """Distinct (CustomerID, Country) pairs keyed 1..N by first appearance."""
    return assign_surrogate_keys(clean, CUSTOMER_KEY, "CustomerKey").select("CustomerKey", *CUSTOMER_KEY)


def lookup_key(lines: DataFrame, dim: DataFrame, business_key, key_name: str) -> DataFrame:
    """Adds ``key_name`` to each line by a null-safe left join on the pair.

    One row out per row in, since the dimension holds each pair once.  The
    planner broadcasts the dimension when its measured size is small and
    otherwise shuffles both sides (splitting skewed keys) on the pair.
    """
    d = dim.select(key_name, *business_key).alias("d")
    left = lines.alias("l")
    joined = left.join(d, null_safe_match(left, d, business_key), "left")
    return joined.select("l.*", F.col(f"d.{key_name}"))


def fact_sales(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One fact row per cleaned line with its date, product and customer keys.

    Columns: file_name, line_no, InvoiceNo, DateKey, ProductKey, CustomerKey,
    Quantity, UnitPrice, SalesAmount.  DateKey is computed from the
    timestamp instead of being looked up.
    """
    keyed = lookup_key(clean, products, PRODUCT_KEY, "ProductKey")
    keyed = lookup_key(keyed, customers, CUSTOMER_KEY, "CustomerKey")
    return keyed.select(
        "file_name",
        "line_no",
        "InvoiceNo",
        calendar_columns("InvoiceDate")[0],
        "ProductKey",
        "CustomerKey",
        "Quantity",
        "UnitPrice",
        "SalesAmount",
    )


def build_star(clean: DataFrame) -> Star:
    """All four tables of one batch with fresh keys 1..N."""
    products = dim_product(clean)
    customers = dim_customer(clean)
    return Star(fact_sales(clean, products, customers), dim_date(clean), products, customers)


def build_star_against(clean: DataFrame, stored_products: DataFrame, stored_customers: DataFrame,
                       stored_dates: DataFrame, members: MemberLines | None = None) -> tuple[Star, Star]:
    """Star of a batch keyed against stored dimensions.

    Returns (star, new_members): ``star`` holds the facts with stored keys
    where the pair is known and new keys from the stored maximum + 1
    otherwise, with the extended dimensions; ``new_members`` holds only the
    members and days the warehouse lacks (its fact is the same facts).
    ``members`` saves looking through all lines for them.
    """
    members = members or MemberLines(clean, clean, clean)
    products = extend_dimension(stored_products, members.products, PRODUCT_KEY, "ProductKey")
    customers = extend_dimension(stored_customers, members.customers, CUSTOMER_KEY, "CustomerKey")
    dates = extend_date_dimension(stored_dates, members.dates)
    fact = fact_sales(clean, products, customers)
    star = Star(fact, dates.drop("is_new"), products.drop("is_new"), customers.drop("is_new"))
    new = Star(
        fact,
        dates.filter("is_new").drop("is_new"),
        products.filter("is_new").drop("is_new"),
        customers.filter("is_new").drop("is_new"),
    )
    return star, new


def extend_date_dimension(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored days plus the batch's days whose DateKey is not stored.

    Columns: the date dimension columns and is_new.
    """
    batch = dim_date(clean)
    new = batch.join(stored.select("DateKey"), "DateKey", "left_anti").withColumn("is_new", F.lit(True))
    old = stored.select(*batch.columns).withColumn("is_new", F.lit(False))
    return old.unionByName(new)


def star_lines(star: Star) -> DataFrame:
    """Each fact with the dimension values its keys point to."""
    d = star.dim_date.select("DateKey", "FullDate", "Weekday")
    p = star.dim_product.select("ProductKey", "StockCode", "Description")
    c = star.dim_customer.select("CustomerKey", "CustomerID", "Country")
    return (
        star.fact.join(F.broadcast(d), "DateKey", "left")
        .join(p, "ProductKey", "left")
        .join(c, "CustomerKey", "left")
        .select(
            "file_name",
            "line_no",
            "DateKey",
            "FullDate",
            "Weekday",
            "ProductKey",
            "StockCode",
            "Description",
            "CustomerKey",
            "CustomerID",
            "Country",
            "SalesAmount",
        )
    )
