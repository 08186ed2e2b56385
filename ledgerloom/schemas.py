"""Column layouts of every stage, and the warehouse's limits and defaults."""

from __future__ import annotations

# The eight fields of a landed invoice line, in the landed files' header order.
SOURCE_FIELDS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Position of a line: the landed file, its arrival time, the 1-based line.
# (landed_at, file_name, line_no) is also the "first appearance" order that
# numbers new dimension members.
LINE_ID = ("file_name", "line_no")
ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")

RAW_SCHEMA = (
    "file_name STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, InvoiceNo STRING, "
    "StockCode STRING, Description STRING, Quantity STRING, InvoiceDate STRING, "
    "UnitPrice STRING, CustomerID STRING, Country STRING"
)

CLEAN_COLUMNS = (
    "file_name",
    "line_no",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "SalesAmount",
)

# Defaults written in place of a missing customer number or description.
DEFAULT_CUSTOMER_ID = -1
DEFAULT_DESCRIPTION = "unknown product"

# Longest text the warehouse columns accept, in characters.
TEXT_LIMITS = {"InvoiceNo": 50, "StockCode": 50, "Country": 50, "Weekday": 20}

DIM_DATE_SCHEMA = (
    "DateKey INT, FullDate DATE, Day INT, Month INT, Quarter INT, Year INT, Weekday STRING"
)
DIM_PRODUCT_SCHEMA = "ProductKey BIGINT, StockCode STRING, Description STRING"
DIM_CUSTOMER_SCHEMA = "CustomerKey BIGINT, CustomerID INT, Country STRING"
FACT_SCHEMA = (
    "InvoiceNo STRING, DateKey INT, ProductKey BIGINT, CustomerKey BIGINT, Quantity INT, "
    "UnitPrice DECIMAL(18,4), SalesAmount DECIMAL(29,4), load_id STRING"
)
INGEST_LOG_SCHEMA = (
    "load_id STRING, file_name STRING, status STRING, started_at TIMESTAMP_NTZ, "
    "finished_at TIMESTAMP_NTZ, rows_loaded BIGINT"
)

FACT_COLUMNS = (
    "InvoiceNo",
    "DateKey",
    "ProductKey",
    "CustomerKey",
    "Quantity",
    "UnitPrice",
    "SalesAmount",
)

# Business keys of the two keyed dimensions.  NULLs compare equal in both.
PRODUCT_KEY = ("StockCode", "Description")
CUSTOMER_KEY = ("CustomerID", "Country")
