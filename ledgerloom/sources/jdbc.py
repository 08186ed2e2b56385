"""Export of a star to a relational database over JDBC.

Dimensions go first, each without the rows whose key the database already
holds (read back with ``spark.read.jdbc`` and removed by a left-anti join),
then the facts are appended.  Writes are batched (``batchsize`` rows per
statement batch) and spread over ``num_partitions`` connections.  Facts are
appended, so running the export twice doubles them, as in the warehouse's
own append semantics; use the Parquet warehouse's load_id replay for
idempotent loads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerloom.operators.star import Star
from ledgerloom.session import stage

DIMENSIONS = (("dim_date", "DateKey"), ("dim_product", "ProductKey"), ("dim_customer", "CustomerKey"))

#: How databases word that a table is missing.
MISSING_TABLE = re.compile(
    r"(relation|table|object).{0,200}(does not exist|doesn't exist|not found)|no such table|invalid object name", re.I | re.S
)


def export_star_jdbc(
    star: Star,
    url: str,
    properties: dict[str, str],
    batchsize: int = 10000,
    num_partitions: int = 8,
    tables: dict[str, str] | None = None,
) -> dict[str, int]:
    """Write ``star`` to the database at ``url``; returns rows written per table.

    ``tables`` maps dim_date, dim_product, dim_customer and fact_sales to
    the target table names (default: those names).
    """
    names = {"dim_date": "dim_date", "dim_product": "dim_product", "dim_customer": "dim_customer",
             "fact_sales": "fact_sales"}
    names.update(tables or {})
    spark = star.fact.sparkSession
    written = {}
    frames = {"dim_date": star.dim_date, "dim_product": star.dim_product, "dim_customer": star.dim_customer}
    for dim, key in DIMENSIONS:
        target = names[dim]
        rows = frames[dim]
        try:
            stored = spark.read.jdbc(url, target, properties=properties).select(key)
            rows = rows.join(stored, key, "left_anti")
        except Exception as exc:
            if not MISSING_TABLE.search(str(exc)):
                raise
        rows = stage(rows, "jdbc-dimension")
        _append(rows, url, target, properties, batchsize, num_partitions)
        written[dim] = rows.count()
    fact = star.fact.select(
        "InvoiceNo", "DateKey", "ProductKey", "CustomerKey", "Quantity", "UnitPrice", "SalesAmount"
    )
    _append(fact, url, names["fact_sales"], properties, batchsize, num_partitions)
    written["fact_sales"] = fact.count()
    return written


def _append(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int, parts: int) -> None:
    (
        df.repartition(parts)
        .write.mode("append")
        .option("batchsize", batchsize)
        .option("numPartitions", parts)
        .jdbc(url, table, properties=properties)
    )
