"""Physical plans: built-in expressions only, no cartesian products, pruned scans."""

import datetime as dt
import os

import pytest

from ledgerloom.operators import reports
from ledgerloom.operators.validation import accepted_lines
from ledgerloom.plans import jobs
from ledgerloom.schemas import RAW_SCHEMA
from ledgerloom.sources.tables import StoredStar, invoice_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_stay_in_the_jvm(spark, data_root, name):
    star = StoredStar(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(reports.REPORTS[name](star))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_clean_scan_prunes_and_broadcasts_rejections(spark, data_root):
    df = jobs.clean_sales_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    explained = df._jdf.queryExecution().simpleString()
    assert "LeftAnti" in explained


def test_report_scan_reads_only_needed_columns(spark, data_root):
    star = StoredStar(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(reports.customer_purchase_frequency(star))
    assert "ReadSchema: struct<InvoiceNo:string,CustomerKey:bigint,Quantity:int,SalesAmount:decimal(29,4)>" in plan


def test_lines_stay_in_place_when_few_files_are_rejected(spark, data_root):
    lines = invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than the lines, more than the names
    try:
        plan = _plan(accepted_lines(lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_accepted_lines_keep_repeats_and_lines_without_a_file(spark):
    # Made-up lines; b is rejected for its missing quantity.
    good = ("L1", "B2", "MUG", "1", "1/4/2021 8:05", "1.00", "20", None)
    landed = dt.datetime(2021, 5, 1)
    rows = [("a", 1, landed, *good), ("a", 1, landed, *good), (None, 1, landed, *good), ("b", 1, landed, *good), ("b", 2, landed, *good[:3], None, *good[4:])]
    lines = spark.createDataFrame(rows, RAW_SCHEMA)
    assert sorted(str(row.file_name) for row in accepted_lines(lines).collect()) == ["None", "a", "a"]
    assert accepted_lines(lines.where("false")).count() == 0
