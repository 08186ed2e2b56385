"""Products that are bought together, for cross-selling.

Only products in enough baskets can form a pair in enough baskets, so the
rest goes before any pair is made.  A basket's products are then dealt into
blocks that meet two by two: an invoice with thousands of products is spread
over many tasks instead of being paired up in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.reports import positive_sales
from ledgerloom.session import stage

#: Products per block of a basket.
BLOCK = 256

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH entry AS (
  SELECT DISTINCT InvoiceNo, ProductKey FROM wh_fact_sales WHERE Quantity > 0 AND SalesAmount > 0
), total AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM entry
), product AS (SELECT ProductKey, count(*) AS n FROM entry GROUP BY ProductKey
), pair AS (
  SELECT a.ProductKey AS product_a, b.ProductKey AS product_b, count(*) AS invoices
  FROM entry a JOIN entry b ON a.InvoiceNo = b.InvoiceNo AND a.ProductKey < b.ProductKey GROUP BY ALL
)
SELECT product_a, product_b, invoices, invoices / a.n AS confidence_ab, invoices / b.n AS confidence_ba,
       invoices * baskets / (a.n * b.n) AS lift
FROM pair JOIN product a ON a.ProductKey = product_a JOIN product b ON b.ProductKey = product_b, total
WHERE 1000 * invoices >= baskets"""


def pairs_in_baskets(entries: DataFrame) -> DataFrame:
    """Rows (product_a, product_b) for each two products of a basket, the smaller first.

    Takes distinct rows (InvoiceNo, ProductKey).
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("InvoiceNo")) / BLOCK).cast("int")
    dealt = entries.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("ProductKey"), F.col("blocks")).cast("int"))
    meetings = F.transform(
        F.expr("sequence(0, blocks - 1)"),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    members = dealt.select("InvoiceNo", "ProductKey", "block", F.inline(meetings))
    side = lambda name: members.select("InvoiceNo", "low", "high", F.col("ProductKey").alias(name), F.col("block").alias(f"{name}_block"))
    both = side("product_a").join(side("product_b"), ["InvoiceNo", "low", "high"])
    # Two products of one block meet once, in the block's meeting with itself.
    once = (F.col("product_a_block") != F.col("product_b_block")) | (F.col("low") == F.col("high"))
    return both.where((F.col("product_a") < F.col("product_b")) & once).select("product_a", "product_b")


def products_bought_together(fact: DataFrame, per_mille: int = 1) -> DataFrame:
    """Product pairs found together in at least ``per_mille`` of a thousand baskets.

    A basket is the set of products that one invoice sells at a positive
    amount.  Confidence is the share of one product's baskets that hold the
    other too; lift compares the pair with what chance would give.
    """
    entries = positive_sales(fact).select("InvoiceNo", "ProductKey").distinct()
    entries = stage(entries, "baskets")
    baskets = entries.agg(F.count_distinct("InvoiceNo")).first()[0]
    enough = lambda count: F.col(count) * 1000 >= baskets * per_mille
    counted = entries.groupBy("ProductKey").agg(F.count("*").alias("baskets"))
    frequent = stage(counted.where(enough("baskets")), "frequent-products")
    pairs = pairs_in_baskets(entries.join(frequent.select("ProductKey"), "ProductKey"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("invoices")).where(enough("invoices"))
    for name in ("product_a", "product_b"):
        pairs = pairs.join(frequent.select(F.col("ProductKey").alias(name), F.col("baskets").cast("double").alias(f"{name}_in")), name)
    return pairs.select(
        "product_a",
        "product_b",
        "invoices",
        (F.col("invoices") / F.col("product_a_in")).alias("confidence_ab"),
        (F.col("invoices") / F.col("product_b_in")).alias("confidence_ba"),
        (F.col("invoices") * F.lit(float(baskets)) / (F.col("product_a_in") * F.col("product_b_in"))).alias("lift"),
    )
