"""A small landed file with every awkward case, and the star and reports it
must produce.  All content is made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerloom.schemas import RAW_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# A quoted comma and quote, a non-ASCII letter, a duplicate line, returns,
# free and negative prices, missing values, a code with three descriptions,
# a customer in two countries, January in two years.
CSV_LINES = [
    '1001,B2,"MUG, 7"" TALL",4,1/4/2021 8:05,2.50,20,France',
    "1001,A1,CAFÉ LAMP,10,1/4/2021 8:05,100.00,20,France",
    '1001,B2,"MUG, 7"" TALL",4,1/4/2021 8:05,2.50,20,France',
    "1002,C3,OAK TABLE,20,1/4/2021 15:30,500.00,10,Spain",
    "C1003,A1,CAFÉ LAMP,-2,1/5/2021 9:00,100.00,20,France",
    "1004,B2,,3,4/11/2021 10:00,0.00,,France",
    "1005,B2,MUG,2,4/11/2021 11:00,3.00,,Spain",
    "1006,B2,MUG,1,4/14/2021 12:00,4.00,20,Spain",
    "1007,D4,ADJUSTMENT,1,4/14/2021 13:00,-50.00,10,Spain",
    "1008,B2,MUG,5,1/3/2022 9:15,2.00,30,",
    '1009,B2,"MUG, 7"" TALL",8,1/3/2022 10:45,2.50,20,France',
    "C1010,D4,ADJUSTMENT,-1,1/3/2022 16:00,-50.00,10,Spain",
]

ROWS = [
    ("1001", "B2", 'MUG, 7" TALL', "4", "1/4/2021 8:05", "2.50", "20", "France"),
    ("1001", "A1", "CAFÉ LAMP", "10", "1/4/2021 8:05", "100.00", "20", "France"),
    ("1001", "B2", 'MUG, 7" TALL', "4", "1/4/2021 8:05", "2.50", "20", "France"),
    ("1002", "C3", "OAK TABLE", "20", "1/4/2021 15:30", "500.00", "10", "Spain"),
    ("C1003", "A1", "CAFÉ LAMP", "-2", "1/5/2021 9:00", "100.00", "20", "France"),
    ("1004", "B2", None, "3", "4/11/2021 10:00", "0.00", None, "France"),
    ("1005", "B2", "MUG", "2", "4/11/2021 11:00", "3.00", None, "Spain"),
    ("1006", "B2", "MUG", "1", "4/14/2021 12:00", "4.00", "20", "Spain"),
    ("1007", "D4", "ADJUSTMENT", "1", "4/14/2021 13:00", "-50.00", "10", "Spain"),
    ("1008", "B2", "MUG", "5", "1/3/2022 9:15", "2.00", "30", None),
    ("1009", "B2", 'MUG, 7" TALL', "8", "1/3/2022 10:45", "2.50", "20", "France"),
    ("C1010", "D4", "ADJUSTMENT", "-1", "1/3/2022 16:00", "-50.00", "10", "Spain"),
]

LANDED_AT = dt.datetime(2022, 1, 10, 6, 0)


def golden_lines(spark, file_name: str = "golden.csv", rows=None, landed_at=LANDED_AT, first_line: int = 1):
    rows = ROWS if rows is None else rows
    data = [(file_name, first_line + i, landed_at, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


EXPECTED_PRODUCTS = [
    (1, "B2", 'MUG, 7" TALL'),
    (2, "A1", "CAFÉ LAMP"),
    (3, "C3", "OAK TABLE"),
    (4, "B2", "unknown product"),
    (5, "B2", "MUG"),
    (6, "D4", "ADJUSTMENT"),
]
EXPECTED_CUSTOMERS = [(1, 20, "France"), (2, 10, "Spain"), (3, -1, "France"), (4, -1, "Spain"), (5, 20, "Spain"), (6, 30, None)]
EXPECTED_PRODUCT_KEYS = [1, 2, 1, 3, 2, 4, 5, 5, 6, 5, 1, 6]
EXPECTED_CUSTOMER_KEYS = [1, 1, 1, 2, 1, 3, 4, 5, 2, 6, 1, 2]
EXPECTED_AMOUNTS = [10, 1000, 10, 10000, -200, 0, 6, 4, -50, 10, 20, 50]
EXPECTED_DATES = [
    (20210104, "Monday"),
    (20210105, "Tuesday"),
    (20210411, "Sunday"),
    (20210414, "Wednesday"),
    (20220103, "Monday"),
]
