"""Approximate aggregates for cheap dashboards over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.reports import positive_sales, priced_sales, with_customers, with_dates


def approx_customers_per_month(star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active customers per month.

    Each task keeps one fixed-size sketch per month, so memory does not
    grow with the number of customers.
    """
    return (
        with_dates(priced_sales(star.fact), star.dim_date, "Year", "Month")
        .groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(F.approx_count_distinct("CustomerKey", rsd).alias("approx_customers"))
    )


def approx_line_value_quantiles(star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive line amounts per country.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values present in the data; with accuracy 10000 the rank error
    is at most 0.01% of the group's lines.
    """
    lines = with_customers(positive_sales(star.fact), star.dim_customer, "Country")
    q = F.percentile_approx("SalesAmount", [0.5, 0.9], accuracy)
    return (
        lines.groupBy(F.col("Country").alias("country"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "country",
            "lines",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def approx_top_products_by_lines(star, support: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Products on at least ``support`` of all fact rows, with estimated counts.

    One pass with a bounded frequent-items sketch per task.  Counts are exact
    while no more than ``tracked`` products occur, and otherwise off by a
    small share of the rows.
    """
    top = F.call_function("approx_top_k", F.col("ProductKey"), F.lit(round(1 / support)), F.lit(tracked))
    found = star.fact.agg(top.alias("_top"), F.count(F.lit(1)).alias("_rows"))
    return (
        found.select("_rows", F.explode("_top").alias("_item"))
        .filter(F.col("_item.count") >= F.col("_rows") * support)
        .select(F.col("_item.item").alias("productkey"), F.col("_item.count").cast("long").alias("approx_lines"))
    )
