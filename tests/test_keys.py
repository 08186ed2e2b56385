"""Surrogate keys: exactly 1..N by first appearance, whatever the partitioning."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators.keys import assign_surrogate_keys, extend_dimension, number_rows
from ledgerloom.schemas import RAW_SCHEMA


def test_number_rows_matches_python_sort(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "x int, s string, id int")
    for parts in (1, 3, 16):
        got = number_rows(df.repartition(parts), [F.col("x"), F.col("s"), F.col("id")], "n", partitions=7)
        got = {r.id: r.n for r in got.collect()}
        order = sorted(data, key=lambda t: (t[0], (t[1] is not None, t[1] or ""), t[2]))
        assert got == {t[2]: i + 1 for i, t in enumerate(order)}


def _lines(spark, rows):
    base = dt.datetime(2023, 1, 1)
    data = [
        (f, n, base + dt.timedelta(days=d), "1", code, desc, "1", "1/1/2023 10:00", "1.00", "1", "X")
        for f, n, d, code, desc in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_first_appearance_orders_by_landing_then_file_then_line(spark):
    # the later-named file landed earlier, so its pairs come first
    rows = [
        ("b.csv", 2, 0, "P2", "two"),
        ("b.csv", 1, 0, "P1", "one"),
        ("a.csv", 1, 1, "P3", "three"),
        ("c.csv", 5, 0, "P1", "one"),
        ("a.csv", 2, 1, "P1", None),
        ("a0.csv", 1, 0, "P4", "four"),
    ]
    keys = assign_surrogate_keys(_lines(spark, rows), ["StockCode", "Description"], "ProductKey")
    got = sorted((r.ProductKey, r.StockCode, r.Description, r.first_file, r.first_line) for r in keys.collect())
    assert got == [
        (1, "P4", "four", "a0.csv", 1),
        (2, "P1", "one", "b.csv", 1),
        (3, "P2", "two", "b.csv", 2),
        (4, "P3", "three", "a.csv", 1),
        (5, "P1", None, "a.csv", 2),
    ]


def test_extend_dimension_keeps_stored_keys(spark):
    stored = spark.createDataFrame(
        [(3, "P1", "one"), (7, "P9", None)], "ProductKey long, StockCode string, Description string"
    )
    rows = [("a.csv", 1, 0, "P1", "one"), ("a.csv", 2, 0, "P5", "five"), ("a.csv", 3, 0, "P9", None),
            ("a.csv", 4, 0, "P1", "one "), ("a.csv", 5, 0, "P5", "five")]
    out = extend_dimension(stored, _lines(spark, rows), ["StockCode", "Description"], "ProductKey")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (3, "P1", "one", False),
        (7, "P9", None, False),
        (8, "P5", "five", True),
        (9, "P1", "one ", True),
    ]


def test_hot_pair_holding_a_third_of_lines(spark):
    # made-up lines: one product pair holds a third of all lines, spread over files
    from ledgerloom.operators.star import build_star

    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(6000):
        code, desc = ("HOT", "HOT ITEM") if i % 3 == 0 else (f"P{i % 997}", f"ITEM {i % 997}")
        rows.append((f"f{i % 40:02d}.csv", i // 40 + 1, base + dt.timedelta(hours=i % 40), code, desc))
    data = [
        (f, n, landed, str(1000 + n), code, desc, "2", "3/1/2023 10:00", "1.50", "12345", "X")
        for f, n, landed, code, desc in rows
    ]
    lines = spark.createDataFrame(data, RAW_SCHEMA).repartition(13)
    from ledgerloom.operators.cleaning import clean_lines

    star = build_star(clean_lines(lines))
    products = star.dim_product.collect()
    assert sorted(r.ProductKey for r in products) == list(range(1, len(products) + 1))
    fact = star.fact.groupBy("ProductKey").count().collect()
    hot_key = [r.ProductKey for r in products if r.StockCode == "HOT"][0]
    counts = {r.ProductKey: r["count"] for r in fact}
    assert counts[hot_key] == 2000 and sum(counts.values()) == 6000
    # the first line of all is file f00.csv line 1, which is the hot pair
    assert hot_key == 1


def test_few_members_are_numbered_from_one_file(spark):
    numbered = number_rows(spark.range(40), ["id"], "n")
    assert len(numbered.inputFiles()) == 1 and numbered.where("n = id + 1").count() == 40
