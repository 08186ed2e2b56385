"""Access to a folder of stored Parquet tables, one ``<name>.parquet`` each.

The folder holds the raw feed (``invoice_lines``), the ingest log and the
warehouse star left by earlier loads (``wh_fact_sales``, ``wh_dim_date``,
``wh_dim_product``, ``wh_dim_customer``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw landed lines."""
    return read_table(spark, root, "invoice_lines")


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_log")


class StoredStar:
    """The four stored warehouse tables of a folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def fact(self) -> DataFrame:
        return read_table(self.spark, self.root, "wh_fact_sales")

    @property
    def dim_date(self) -> DataFrame:
        return read_table(self.spark, self.root, "wh_dim_date")

    @property
    def dim_product(self) -> DataFrame:
        return read_table(self.spark, self.root, "wh_dim_product")

    @property
    def dim_customer(self) -> DataFrame:
        return read_table(self.spark, self.root, "wh_dim_customer")
