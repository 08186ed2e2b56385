"""The order in which customers discover products.

Only the first purchase of a product counts, so a customer's history holds
each product once.  Products that too few customers bought cannot be on a
path that enough customers follow; they go first, which also bounds how long
a history can be.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.reports import positive_sales
from ledgerloom.session import stage

#: Paths may have any length; Spark asks for a number.
LONGEST_PATH = 2**31 - 1


def first_purchases(star) -> DataFrame:
    """The first day on which each identified customer bought each product (CustomerKey, ProductKey, day)."""
    bought = positive_sales(star.fact).groupBy("CustomerKey", "ProductKey").agg(F.min("DateKey").alias("day"))
    known = star.dim_customer.where("CustomerID != -1").select("CustomerKey").distinct()
    return bought.join(known, "CustomerKey", "left_semi")


def frequent_paths(firsts: DataFrame, percent: int = 5) -> DataFrame:
    """Paths of two or more products that ``percent`` % of the customers follow.

    Takes rows (CustomerKey, ProductKey, day), one per customer and product.
    A customer follows a path if each of its products was first bought on a
    later day than the one before it.  Returns path, customers and share.
    """
    firsts = stage(firsts, "first-purchases")
    customers = firsts.agg(F.count_distinct("CustomerKey")).first()[0]
    enough = lambda count: F.col(count) * 100 >= customers * percent
    counted = firsts.groupBy("ProductKey").agg(F.count("*").alias("n"))
    frequent = stage(counted.where(enough("n")).select("ProductKey"), "discovered-products")
    by_day = firsts.join(frequent, "ProductKey").groupBy("CustomerKey", "day").agg(F.sort_array(F.collect_list("ProductKey")).alias("products"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "products")))
    histories = by_day.groupBy("CustomerKey").agg(in_order.getField("products").alias("sequence"))
    # Spark counts from the customers with a history; half a customer less keeps rounding from losing a path.
    with_history = max(1, histories.count())
    support = max(0.0, (customers * percent / 100 - 0.5) / with_history)
    search = PrefixSpan(minSupport=min(1.0, support), maxPatternLength=LONGEST_PATH)
    found = search.findFrequentSequentialPatterns(histories.select("sequence"))
    # Products bought on the same day have no order, so they make no path.
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda products: F.size(products) == 1)
    paths = found.where(single & enough("freq"))
    return paths.select(F.flatten("sequence").alias("path"), F.col("freq").alias("customers"), (F.col("freq") / customers).alias("share"))


def purchase_sequences(star, percent: int = 5) -> DataFrame:
    """Orders in which many identified customers discover products, to suggest what to offer next."""
    return frequent_paths(first_purchases(star), percent)
