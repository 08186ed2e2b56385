"""Baskets, returns and warehouse repairs on small hand-made facts and against plain loops."""

import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from ledgerloom.operators import baskets, returns
from ledgerloom.schemas import FACT_SCHEMA


def facts(spark, rows):
    """Rows (invoice, day, product, customer, quantity, price, load) as facts."""
    price = lambda p: None if p is None else Decimal(p)
    return spark.createDataFrame(
        [(i, 20240100 + d, p, c, q, price(u), None if u is None else price(u) * q, load) for i, d, p, c, q, u, load in rows], FACT_SCHEMA
    )


def test_pairs_of_a_few_baskets(spark):
    rows = [("1", 1, p, 1, 1, "2", "a") for p in (7, 5, 7)] + [("2", 1, 5, 1, 1, "2", "a"), ("3", 1, 7, 1, 1, "2", "a")]
    rows += [("3", 1, 5, 1, 1, "0", "a"), ("3", 1, 5, 1, -1, "2", "a")]
    found = baskets.products_bought_together(facts(spark, rows)).collect()
    assert [tuple(row) for row in found] == [(5, 7, 1, 0.5, 0.5, 0.75)]
    assert baskets.products_bought_together(facts(spark, rows).where("false")).count() == 0


def test_pairs_of_a_basket_of_many_blocks(spark):
    products = {"large": range(0, 3 * (baskets.BLOCK + 40), 3), "small": [3, 9, 10], "one": [3]}
    entries = spark.createDataFrame([(i, p) for i, held in products.items() for p in held], "InvoiceNo string, ProductKey long")
    found = Counter(map(tuple, baskets.pairs_in_baskets(entries).collect()))
    assert found == Counter(pair for held in products.values() for pair in combinations(held, 2))


def test_returned_units_use_up_the_oldest_purchases(spark):
    lines = [
        ("A", 1, 5, 1, 3, "1", "x"),
        ("A", 1, 5, 1, 1, "1", "x"),
        ("C", 1, 5, 1, -2, "1", "x"),  # bought on the same day only: matches nothing
        ("B", 2, 5, 1, 2, None, "x"),
        ("C", 3, 5, 1, -5, "1", "x"),
        ("D", 3, 5, 1, -9, "1", "x"),  # no cancellation
        ("C", 4, 5, 1, -4, "1", "x"),
        ("E", 5, 5, 1, 8, "1", "x"),
        ("C", 6, 5, 1, -1, "1", "x"),
        ("C", 6, 6, 1, -1, "1", "x"),
    ]
    found = {tuple(row) for row in returns.returns_matched_to_purchases(facts(spark, lines)).collect()}
    day = lambda d: None if d is None else 20240100 + d
    wanted = [(5, 1, None, 2), (5, 3, 1, 4), (5, 3, 2, 1), (5, 4, 2, 1), (5, 4, None, 3), (5, 6, 5, 1), (6, 6, None, 1)]
    assert found == {(1, product, day(back), day(bought), units) for product, back, bought, units in wanted}


def test_matched_returns_equal_a_plain_loop(spark):
    lines = [("C" if n % 3 == 0 else "A", n * 7 % 28, n % 2, n % 3 % 2, -(n % 11) if n % 3 == 0 else n % 7, "1", "x") for n in range(400)]
    bought, returned = defaultdict(Counter), defaultdict(Counter)
    for _, day, product, customer, quantity, _, _ in lines:
        (bought if quantity > 0 else returned)[customer, product][20240100 + day] += abs(quantity)
    wanted = Counter()
    for key, days in returned.items():
        unused = dict(sorted(bought[key].items()))
        for day, units in sorted(days.items()):
            for earlier in [d for d in unused if d < day]:
                used = min(units, unused[earlier])
                unused[earlier] -= used
                units -= used
                wanted[(*key, day, earlier)] += used
            wanted[(*key, day, None)] += units
    found = {tuple(row)[:4]: row.units for row in returns.returns_matched_to_purchases(facts(spark, lines)).collect()}
    assert found == +wanted


def test_price_paid_is_the_highest_of_the_latest_earlier_day(spark):
    lines = [
        ("A", 1, 5, 1, 1, "9", "x"),
        ("A", 2, 5, 1, 1, "2", "x"),
        ("A", 2, 5, 1, 1, "3", "x"),
        ("A", 3, 5, 1, 1, None, "x"),
        ("C", 4, 5, 1, -2, "4.5", "x"),
        ("C", 4, 5, 1, -2, "4.5", "x"),
        ("C", 4, 5, 1, -1, None, "x"),
        ("A", 4, 5, 1, 1, "8", "x"),
        ("C", 4, 5, 2, -1, "1", "x"),
    ]
    found = returns.price_paid_before_return(facts(spark, lines)).select("CustomerKey", "purchase_datekey", "paid_price", "excess_refund")
    assert Counter(map(tuple, found.collect())) == Counter(
        {(1, 20240102, 3, 3): 2, (1, 20240102, 3, None): 1, (2, None, None, None): 1}
    )
