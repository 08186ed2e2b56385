"""Approximate aggregates against exact brute force on skewed made-up facts."""

import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from ledgerloom.operators.approx import approx_top_products_by_lines


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    keys = [1] * 3000 + [2] * 150 + [3] * 95 + [4] * 89
    keys += [rnd.randint(10, 5000) for _ in range(10000 - len(keys))]
    rnd.shuffle(keys)
    fact = spark.createDataFrame([(k,) for k in keys], "ProductKey long").repartition(7)
    got = {r.productkey: r.approx_lines for r in approx_top_products_by_lines(SimpleNamespace(fact=fact), tracked=2048).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    n = len(keys)
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n
    assert got[1] >= 2900


def test_heavy_hitters_exact_when_all_products_are_tracked(spark):
    fact = spark.range(0, 5000).select((F.col("id") % 40).alias("ProductKey"))
    got = {r.productkey: r.approx_lines for r in approx_top_products_by_lines(SimpleNamespace(fact=fact)).collect()}
    assert got == {k: 125 for k in range(40)}


def test_quantiles_and_distinct_customers_against_exact(spark, data_root):
    import math
    import os

    from ledgerloom.operators import approx, reports
    from ledgerloom.sources.tables import StoredStar

    star = StoredStar(spark, os.path.join(data_root, "sf0.01"))
    lines = reports.with_customers(reports.positive_sales(star.fact), star.dim_customer, "Country")
    amounts = {}
    for r in lines.select("Country", "SalesAmount").collect():
        amounts.setdefault(r.Country, []).append(float(r.SalesAmount))
    got = approx.approx_line_value_quantiles(star).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[r.country])
        n = len(values)
        assert r.lines == n
        tolerance = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance
    exact = {(r.year, r.month): r.active_customers for r in reports.monthly_sales_trends(star).collect()}
    estimated = {(r.year, r.month): r.approx_customers for r in approx.approx_customers_per_month(star).collect()}
    assert set(exact) == set(estimated)
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= 0.05 * count
