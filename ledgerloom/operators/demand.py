"""Monthly demand per product, forecast from its own history and a shared season.

A single product sells too little in a month to show a season of its own, so
the season is taken from all products together: one figure per calendar
month.  Each product's history without it is smoothed exponentially, and the
product keeps the smoothing that would have foretold its own past best.

A rare bulk order says little about the months to come but outweighs years of
ordinary sales, so months far above a product's usual one count only up to a
multiple of it.  Forecasts are thus of ordinary demand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.reports import sold_lines, with_dates
from ledgerloom.session import stage

#: How much the newest month counts; 0 stands for the plain mean of all months.
SMOOTHINGS = (0.0, 0.05, 0.1, 0.2, 0.35, 0.6)
#: A month counts up to this many times the median of the product's months with sales.
BULK = 5
#: Months at a history's start that no smoothing is judged by.
WARM_UP = 3


def month_number(day: Column) -> Column:
    """Months since the year 0, so that consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_units(star) -> DataFrame:
    """Units sold per product and month (productkey, month, units), returns not taken off.

    The newest month is left out unless its last day has come.
    """
    sold = with_dates(sold_lines(star.fact), star.dim_date, "FullDate")
    by_day = sold.groupBy("ProductKey", "FullDate").agg(F.sum("Quantity").alias("units"))
    by_month = stage(
        by_day.groupBy(F.col("ProductKey").alias("productkey"), month_number(F.col("FullDate")).alias("month")).agg(
            F.sum("units").alias("units"), F.max("FullDate").alias("last_day")
        ),
        "monthly-units",
    )
    # The day after the last one belongs to the first month that is not whole.
    open_month = by_month.agg(month_number(F.date_add(F.max("last_day"), 1))).first()[0]
    return by_month.where(F.col("month") < F.lit(open_month)).drop("last_day")


def season(totals: dict[int, float]) -> np.ndarray:
    """Factors for January to December from the units sold per month number.

    Each month is compared with the year around it.  Calendar months that no
    whole year surrounds get 1, as does every month of a history under two years.
    """
    factors = np.ones(12)
    if not totals or max(totals) - min(totals) < 23:
        return factors
    first = min(totals)
    units = np.array([totals.get(month, 0) for month in range(first, max(totals) + 1)], float)
    year = np.convolve(units, np.array([0.5, *[1] * 11, 0.5]) / 12, "valid")
    ratios = units[6:-6] / np.maximum(year, 1e-9)
    for month in range(12):
        same = ratios[(first + 6 + np.arange(len(ratios))) % 12 == month]
        factors[month] = np.median(same) if len(same) else 1
    return np.maximum(factors / factors.mean(), 0.05)


def smoothed(units: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next level and typical error of each row of a matrix of products by months.

    ``known`` is false before a product's first sale.  The error is the mean
    absolute difference between a month and what had been expected of it, NaN
    for histories too short to tell.
    """
    best_level, best_error = np.zeros(len(units)), np.full(len(units), np.inf)
    for newest in SMOOTHINGS:
        level, seen = np.zeros(len(units)), np.zeros(len(units))
        error, judged = np.zeros(len(units)), np.zeros(len(units))
        for month in range(units.shape[1]):
            now, here = units[:, month], known[:, month]
            counts = here & (seen >= WARM_UP)
            error += np.where(counts, np.abs(now - level), 0)
            judged += counts
            seen += here
            # At first every month counts alike, so that the first one does not weigh too much.
            weight = np.maximum(newest, 1 / np.maximum(seen, 1))
            level = np.where(here, level + weight * (now - level), level)
        mean_error = np.where(judged > 0, error / np.maximum(judged, 1), np.inf)
        better = (mean_error < best_error) | (newest == SMOOTHINGS[0])
        best_level, best_error = np.where(better, level, best_level), np.where(better, mean_error, best_error)
    return best_level, np.where(np.isinf(best_error), np.nan, best_error)


def forecast_units(sales: DataFrame, months: int = 3) -> DataFrame:
    """Units that each product should sell in each of the coming ``months``.

    Takes rows (productkey, month, units), one per product and month with
    sales; months in between count as 0.  Returns productkey, month (its first
    day), units and typical_error, which is null for products first sold in
    the last few months.
    """
    usual = F.median("units").over(Window.partitionBy("productkey"))
    sales = sales.select("productkey", "month", F.least(F.col("units").cast("double"), BULK * usual).alias("units"))
    totals = {row.month: row.units for row in sales.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    if not totals:
        return sales.select("productkey", first_day(F.col("month")).alias("month"), "units", F.lit(None).cast("double").alias("typical_error"))
    first, last, factors = min(totals), max(totals), season(totals)

    @F.arrow_udf("struct<level: double, error: double>")
    def fitted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_month = factors[np.arange(first, last + 1) % 12]
        for histories in batches:
            entries = histories.flatten()
            units = np.zeros((len(histories), last - first + 1))
            rows = np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy())
            units[rows, entries.field("month").to_numpy() - first] = entries.field("units").to_numpy()
            level, error = smoothed(units / by_month, np.maximum.accumulate(units > 0, axis=1))
            yield pa.StructArray.from_arrays([pa.array(level), pa.array(error, from_pandas=True)], ["level", "error"])

    # A product has at most one entry per month, so its history is as short as the calendar.
    histories = sales.groupBy("productkey").agg(F.collect_list(F.struct("month", "units")).alias("history"))
    coming = F.array(*[F.struct(F.lit(last + n).alias("number"), F.lit(float(factors[(last + n) % 12])).alias("factor")) for n in range(1, months + 1)])
    forecast = histories.select("productkey", fitted("history").alias("fit")).select("productkey", "fit", F.inline(coming))
    return forecast.select(
        "productkey",
        first_day(F.col("number")).alias("month"),
        (F.col("fit.level") * F.col("factor")).alias("units"),
        (F.col("fit.error") * F.col("factor")).alias("typical_error"),
    )


def forecast_product_demand(star, months: int = 3) -> DataFrame:
    """Forecast of each product's units for the coming months, for purchasing."""
    return forecast_units(monthly_units(star), months)


def forecast_errors(sales: DataFrame, months: int = 3) -> DataFrame:
    """How far forecasts of the last ``months`` would have been off, in units per product and month.

    Returns one row: forecast_error, and same_as_last_month_error for the
    plain guess that every month repeats the last known one.
    """
    last = sales.agg(F.max("month")).first()[0]
    past = sales.where(F.col("month") <= F.lit(last) - months)
    forecast = forecast_units(past, months).select("productkey", month_number(F.col("month")).alias("month"), F.col("units").alias("expected"))
    before = past.where(F.col("month") == F.lit(last) - months).select("productkey", F.col("units").alias("before"))
    compared = forecast.join(sales, ["productkey", "month"], "left").join(before, "productkey", "left").fillna(0, ["units", "before"])
    off = lambda guess: F.avg(F.abs(F.col("units") - F.col(guess)))
    return compared.agg(off("expected").alias("forecast_error"), off("before").alias("same_as_last_month_error"))
