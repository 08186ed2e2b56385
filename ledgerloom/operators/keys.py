"""Surrogate keys numbered 1..N by first appearance, at any scale.

A global ``row_number()`` would pull every member into one task.  Instead
the members are range-partitioned on the ordering, sorted inside each
partition and written as a staged Parquet table: one file per partition,
named by the partition's number, rows in order.  Each file's row count is
read, a running sum over those few counts gives every file its starting
number, and a row's number is that start plus its row index inside the file
(Parquet's ``_metadata.row_index``).  This is the DataFrame form of
``zipWithIndex``: one shuffle for the range partitioning, two narrow reads
of the staged table, and the only broadcast is one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import ARRIVAL_ORDER
from ledgerloom.session import scratch_folder


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    order: Sequence,
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique column); then the
    numbers do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    # Without a given number, Spark merges small ranges, so that few members make few files.
    ranges = [partitions, *order_cols] if partitions else order_cols
    path = scratch_folder(spark, "numbering")
    df.repartitionByRange(*ranges).sortWithinPartitions(*order_cols).write.option("maxRecordsPerFile", 0).parquet(path)
    staged = spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_name").alias("_part"),
        F.col("_metadata.row_index").alias("_row"),
    )
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    place = F.regexp_extract("_part", r"part-(\d+)", 1).cast("long")
    running = Window.orderBy(place, "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_part", (F.sum("_size").over(running) - F.col("_size")).alias("_before"))
    return (
        staged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.lit(start) + F.col("_before") + F.col("_row")).cast("long"))
        .drop("_part", "_row", "_before")
    )


def first_appearances(lines: DataFrame, business_key: Sequence[str]) -> DataFrame:
    """One row per distinct business key with its first line.

    Columns: the key columns, first_landed_at, first_file, first_line.
    NULLs in the key group together, so they compare equal.
    """
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_first")
    return lines.groupBy(*business_key).agg(first).select(
        *business_key,
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
    )


def number_members(members: DataFrame, key_name: str, start: int = 1) -> DataFrame:
    """Numbers first-appearance rows in (landed_at, file_name, line_no) order."""
    return number_rows(members, ["first_landed_at", "first_file", "first_line"], key_name, start)


def assign_surrogate_keys(
    lines: DataFrame, business_key: Sequence[str], key_name: str, start: int = 1
) -> DataFrame:
    """Distinct business keys numbered ``start``.. by first appearance.

    Columns: key_name, the business key, first_file, first_line.
    """
    keyed = number_members(first_appearances(lines, business_key), key_name, start)
    return keyed.select(key_name, *business_key, "first_file", "first_line")


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition where NULL equals NULL on every column."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def extend_dimension(
    stored: DataFrame, lines: DataFrame, business_key: Sequence[str], key_name: str
) -> DataFrame:
    """Stored members unchanged plus the batch's unseen business keys.

    New members are numbered from the stored maximum key + 1 in
    first-appearance order.  Columns: key_name, the business key, is_new.
    """
    stored_keys = stored.select(*business_key).alias("s")
    members = first_appearances(lines, business_key).alias("m")
    unseen = members.join(stored_keys, null_safe_match(members, stored_keys, business_key), "left_anti")
    top = stored.agg(F.max(key_name)).first()[0] or 0
    new = number_members(unseen, key_name, start=int(top) + 1).select(
        key_name, *business_key, F.lit(True).alias("is_new")
    )
    old = stored.select(key_name, *business_key, F.lit(False).alias("is_new"))
    return old.unionByName(new)
