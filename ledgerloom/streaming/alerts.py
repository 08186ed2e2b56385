"""Alerts for customers who spend far more than usual, as files land.

What each customer spent before is kept as running totals.  A micro-batch
reads the totals that earlier batches left and writes those of its own
customers, and its alerts, under its batch id.  A batch that is delivered
again after a stop reads the same totals and replaces what it wrote, so no
alert is given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import without_rejected
from ledgerloom.session import stage
from ledgerloom.streaming.landed import (
    FILES_PER_TRIGGER,
    judged_batch,
    landed_stream,
    read_parts,
    run_stream,
    write_batch_part,
)

#: An alert needs so many earlier files with purchases, and more than so many times their mean spending.
ENOUGH_FILES = 3
FAR_MORE = 5
#: Every so many batches the totals of all customers are written, so that a batch reads only those since then.
BATCHES_PER_SUMMARY = 20

MONEY = "DECIMAL(38,4)"
TOTALS_SCHEMA = f"customerid INT, files BIGINT, spend {MONEY}, batch_id BIGINT"
ALERTS_SCHEMA = f"customerid INT, file_name STRING, spend {MONEY}, earlier_files BIGINT, earlier_spend {MONEY}, batch_id BIGINT"


def spend_per_file(judged: DataFrame) -> DataFrame:
    """What each identified customer spent in each accepted file (customerid, landed_at, file_name, spend).

    Lines are summed before their files are judged, so that only sums are
    written.
    """
    counts = (F.col("Quantity") > 0) & (F.col("SalesAmount") > 0) & (F.col("CustomerID") != -1)
    buyer = F.when(counts, F.col("CustomerID")).alias("customerid")
    sums = judged.groupBy(buyer, "landed_at", "file_name").agg(F.sum("SalesAmount").cast(MONEY).alias("spend"), F.max("_bad").alias("_bad"))
    return without_rejected(stage(sums, "file-spending")).where("customerid IS NOT NULL")


def totals_before(spark: SparkSession, totals: str, batch_id: int) -> DataFrame:
    """Every customer's files and spending (customerid, files, spend) before a batch."""
    summary = max(batch_id - 1, 0) // BATCHES_PER_SUMMARY * BATCHES_PER_SUMMARY
    parts = read_parts(spark, TOTALS_SCHEMA, totals).where(F.col("batch_id").between(summary, batch_id - 1))
    latest = parts.groupBy("customerid").agg(F.max_by(F.struct("files", "spend"), "batch_id").alias("total"))
    return latest.select("customerid", "total.*")


def unusual_spending(spends: DataFrame, before: DataFrame) -> DataFrame:
    """The files in which customers spent far more than in those before.

    ``spends`` has a row per customer and file, ``before`` the totals of
    earlier files.  Files count in order of landing, then of name.
    """
    earlier = Window.partitionBy("customerid").orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    known = before.select("customerid", "files", F.col("spend").alias("known_spend"))
    placed = spends.join(known, "customerid", "left").select(
        "customerid",
        "file_name",
        "spend",
        (F.coalesce("files", F.lit(0)) + F.count("*").over(earlier)).alias("earlier_files"),
        (F.coalesce("known_spend", F.lit(0)) + F.coalesce(F.sum("spend").over(earlier), F.lit(0))).cast(MONEY).alias("earlier_spend"),
    )
    far_more = F.col("spend") * F.col("earlier_files") > F.col("earlier_spend") * FAR_MORE
    return placed.where((F.col("earlier_files") >= ENOUGH_FILES) & far_more)


def spending_alerts_handler(landing: str, totals: str, alerts: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spends = spend_per_file(judged_batch(batch, landing))
        before = stage(totals_before(batch.sparkSession, totals, batch_id), "earlier-spending")
        write_batch_part(unusual_spending(spends, before), alerts, batch_id)
        if batch_id % BATCHES_PER_SUMMARY:
            before = before.join(spends, "customerid", "left_semi")
        added = spends.select("customerid", F.lit(1).cast("long").alias("files"), "spend")
        summed = before.unionByName(added).groupBy("customerid").agg(F.sum("files").alias("files"), F.sum("spend").cast(MONEY).alias("spend"))
        write_batch_part(summed, totals, batch_id)

    return handle


def stream_spending_alerts(spark: SparkSession, landing: str, state_root: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Alerts over all files landed so far, one row per customer and file.

    Processes what has landed since the last run.  Returns customerid,
    file_name, spend, earlier_files and earlier_spend.  Rejected files and
    anonymous buyers take no part.  Files that land at the same moment are
    taken by name within a trigger.
    """
    alerts = f"{state_root}/alerts"
    handler = spending_alerts_handler(landing, f"{state_root}/spending_totals", alerts)
    run_stream(landed_stream(spark, landing, files_per_trigger), handler, f"{state_root}/checkpoint_alerts")
    return read_parts(spark, ALERTS_SCHEMA, alerts).drop("batch_id")
