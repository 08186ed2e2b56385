"""Customer numbers and invoice dates that are hard to read, with expected values by hand."""

import datetime as dt

from ledgerloom.operators.cleaning import clean_sales, coerce_types
from ledgerloom.operators.files import landed_files_inventory

SCHEMA = (
    "file_name string, line_no long, landed_at timestamp_ntz, InvoiceNo string, StockCode string, Description string, "
    "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"
)


def lines(spark, fields):
    """A line per (file_name, CustomerID, InvoiceDate)."""
    landed = dt.datetime(2024, 5, 1)
    rows = [(f, n, landed, "1", "00731", "x", "2", day, "1.5", customer, "Y") for n, (f, customer, day) in enumerate(fields, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_customer_numbers_are_truncated_and_unreadable_ones_stay_unknown(spark):
    numbers = {
        "12345": 12345,
        "12345.0": 12345,
        "12345.99999": 12345,
        "-7.99999": -7,
        "abc": None,
        "99999999999": None,
        "9" * 30: None,
        "NA": -1,
        None: -1,
    }
    raw = lines(spark, [("a.csv", text, "5/1/2024 9:05") for text in numbers])
    assert [row.CustomerID for row in clean_sales(raw).orderBy("line_no").collect()] == list(numbers.values())
    typed = [row.CustomerID for row in coerce_types(raw).orderBy("line_no").collect()]
    assert typed == [*list(numbers.values())[:-2], None, None]


def test_date_style_of_landed_files(spark):
    fields = [("none", "1", "soon"), ("none", "1", None), ("us", "1", "5/1/2024 9:05"), ("us", "1", "2/30/2024 9:05")]
    fields += [("iso", "1", "2024-05-01 09:05:00"), ("both", "1", "5/1/2024 9:05"), ("both", "1", "2024-05-01 09:05:00")]
    found = {row.file_name: row.date_style for row in landed_files_inventory(lines(spark, fields)).collect()}
    assert found == {"none": None, "us": "us", "iso": "iso", "both": "mixed"}
