"""Returned goods and the earlier purchases that they belong to.

A customer's trade in a product is first added up by day, so the busiest pair
of customer and product, such as anonymous buyers of the best seller, has no
more rows than the calendar has days, however many lines it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import stage

TRADE = ["CustomerKey", "ProductKey"]

PRICE_PAID_BEFORE_RETURN_SQL = """
WITH paid AS (
  SELECT CustomerKey, ProductKey, DateKey AS purchase_datekey, max(UnitPrice) AS paid_price
  FROM wh_fact_sales WHERE Quantity > 0 AND UnitPrice IS NOT NULL GROUP BY ALL
)
SELECT f.InvoiceNo, f.DateKey, f.ProductKey, f.CustomerKey, f.Quantity, f.UnitPrice, purchase_datekey, paid_price,
       (f.UnitPrice - paid_price) * -f.Quantity AS excess_refund
FROM wh_fact_sales f ASOF LEFT JOIN paid p
  ON f.CustomerKey = p.CustomerKey AND f.ProductKey = p.ProductKey AND f.DateKey > p.purchase_datekey
WHERE f.InvoiceNo LIKE 'C%' AND f.Quantity < 0"""


def is_return() -> Column:
    """Lines of a cancellation that take units back."""
    return F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)


def returns_matched_to_purchases(fact: DataFrame) -> DataFrame:
    """Charges returned units to the days on which they were bought.

    A returned unit uses up the oldest unit bought on an earlier day that no
    return has used yet.  Returns customerkey, productkey, return_datekey,
    purchase_datekey (null for units without a purchase) and units.

    Units are counted off in order of purchase.  Up to a day of return d the
    returns have used U(d) = min(U(d - 1) + returned(d), bought before d)
    units, which is a running minimum, and each day of return uses the units
    from U(d - 1) on.  Where these stretches begin and the days of purchase
    change, a window over both finds what overlaps, without pairing the days.
    """
    by_day = fact.groupBy(*TRADE, "DateKey").agg(
        F.sum(F.when(F.col("Quantity") > 0, F.col("Quantity")).otherwise(0)).alias("bought"),
        F.sum(F.when(is_return(), -F.col("Quantity").cast("long")).otherwise(0)).alias("returned"),
    )
    day = Window.partitionBy(*TRADE).orderBy("DateKey")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = by_day.withColumns(
        {"before": F.sum("bought").over(so_far) - F.col("bought"), "all_returned": F.sum("returned").over(so_far)}
    )
    room = F.min(F.col("before") - F.col("all_returned")).over(so_far)
    counted = counted.withColumn("used", F.col("all_returned") + F.least(F.lit(0), room))
    counted = counted.withColumn("matched", F.col("used") - F.coalesce(F.lag("used").over(day), F.lit(0)))
    counted = counted.where("bought > 0 or returned > 0")

    purchase = F.struct(
        F.col("before").alias("start"), F.col("DateKey").alias("purchase"), F.lit(None).cast("struct<day: int, end: bigint>").alias("back")
    )
    back = F.struct(
        (F.col("used") - F.col("matched")).alias("start"),
        F.lit(None).cast("int").alias("purchase"),
        F.struct(F.col("DateKey").alias("day"), F.col("used").alias("end")).alias("back"),
    )
    stretches = F.array_compact(F.array(F.when(F.col("bought") > 0, purchase), F.when(F.col("matched") > 0, back)))
    starts = counted.select(*TRADE, F.inline(stretches))
    unit = Window.partitionBy(*TRADE).orderBy("start")
    up_to_here = unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = starts.select(
        *TRADE,
        "start",
        F.lead("start").over(unit).alias("next"),
        F.last("purchase", ignorenulls=True).over(up_to_here).alias("purchase"),
        F.last("back", ignorenulls=True).over(up_to_here).alias("back"),
    )
    matched = pieces.where("back is not null").select(
        *TRADE, F.col("back.day").alias("DateKey"), "purchase", (F.least("next", "back.end") - F.col("start")).alias("units")
    )
    unmatched = counted.select(*TRADE, "DateKey", F.lit(None).cast("int").alias("purchase"), (F.col("returned") - F.col("matched")).alias("units"))
    return matched.unionByName(unmatched).where("units > 0").select(
        F.col("CustomerKey").alias("customerkey"),
        F.col("ProductKey").alias("productkey"),
        F.col("DateKey").alias("return_datekey"),
        F.col("purchase").alias("purchase_datekey"),
        "units",
    )


def price_paid_before_return(fact: DataFrame) -> DataFrame:
    """Every returned line with the price that its customer last paid for the product.

    That is the highest price on the latest earlier day of purchase.  The
    excess is positive where more was refunded than paid; it and the price
    are null where no earlier purchase is known.
    """
    paid = F.max(F.when(F.col("Quantity") > 0, F.col("UnitPrice")))
    by_day = fact.groupBy(*TRADE, "DateKey").agg(paid.alias("paid"), F.count_if(is_return()).alias("returns"))
    earlier = Window.partitionBy(*TRADE).orderBy("DateKey").rowsBetween(Window.unboundedPreceding, -1)
    purchase = F.when(F.col("paid").isNotNull(), F.struct(F.col("DateKey").alias("day"), F.col("paid").alias("price")))
    last_paid = by_day.withColumn("last", F.last(purchase, ignorenulls=True).over(earlier)).where("returns > 0 and last is not null")
    # Written first: a join straight after the grouping could not split a busy customer and product over several tasks.
    last_paid = stage(last_paid.select(*TRADE, "DateKey", "last"), "last-paid")
    returned = fact.where(is_return()).join(last_paid, [*TRADE, "DateKey"], "left")
    excess = (F.col("UnitPrice") - F.col("last.price")) * -F.col("Quantity")
    return returned.select(
        "InvoiceNo",
        "DateKey",
        "ProductKey",
        "CustomerKey",
        "Quantity",
        "UnitPrice",
        F.col("last.day").alias("purchase_datekey"),
        F.col("last.price").alias("paid_price"),
        excess.cast("decimal(38,4)").alias("excess_refund"),
    )
