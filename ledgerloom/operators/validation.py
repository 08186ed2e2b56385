"""File-level validation of landed invoice lines.

A landed file is loaded whole or not at all: one line with a missing or
unreadable quantity or invoice date, a missing invoice number or stock code,
or text longer than the warehouse columns allow rejects its entire file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_missing
from ledgerloom.functions.columns import with_parsed_fields
from ledgerloom.schemas import TEXT_LIMITS
from ledgerloom.session import stage


def _too_long(name: str) -> Column:
    return F.coalesce(F.char_length(F.col(name)) > TEXT_LIMITS[name], F.lit(False))


def line_rules() -> list[tuple[str, str, Column]]:
    """(rule, field, condition) for every reason a line rejects its file.

    The conditions read the columns of ``with_parsed_fields``.
    """
    return [
        ("missing_quantity", "Quantity", is_missing("Quantity")),
        ("bad_quantity", "Quantity", ~is_missing("Quantity") & F.col("_qty").isNull()),
        ("missing_invoice_date", "InvoiceDate", is_missing("InvoiceDate")),
        ("bad_invoice_date", "InvoiceDate", ~is_missing("InvoiceDate") & F.col("_ts").isNull()),
        ("missing_invoice_no", "InvoiceNo", is_missing("InvoiceNo")),
        ("missing_stock_code", "StockCode", is_missing("StockCode")),
        ("long_invoice_no", "InvoiceNo", _too_long("InvoiceNo")),
        ("long_stock_code", "StockCode", _too_long("StockCode")),
        ("long_country", "Country", _too_long("Country")),
    ]


def line_is_bad() -> Column:
    """True when any rule applies to the line (over ``with_parsed_fields``)."""
    cond = F.lit(False)
    for _, _, rule in line_rules():
        cond = cond | F.coalesce(rule, F.lit(False))
    return cond


def line_problems(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, rule) that applies, with the raw text.

    Columns: file_name, line_no, rule, value.  The rules are evaluated in one
    projection and exploded, so this is a single narrow pass over the lines.
    """
    hits = F.array(
        *[
            F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.col(field).alias("value")))
            for rule, field, cond in line_rules()
        ]
    )
    return (
        with_parsed_fields(lines)
        .select("file_name", "line_no", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("p"))
        .select("file_name", "line_no", "p.rule", "p.value")
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Distinct file_name of every file with at least one bad line.

    Each line's verdict is a projected flag, aggregated per file with a
    partial aggregate before the shuffle (one row per file per task), and
    only then filtered.  Filtering the lines directly would let the
    optimizer push the rule below the parse projections and repeat every
    parse expression inside the predicate.
    """
    verdicts = with_parsed_fields(lines).select("file_name", line_is_bad().alias("_bad"))
    return verdicts.groupBy("file_name").agg(F.max("_bad").alias("_bad")).filter("_bad").select("file_name")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines of files that pass validation, every line kept.

    A left-anti join against the rejected names.  They are written first, so
    that their size is known when the join is planned: a small list is
    broadcast and the lines stay where they are, a large one gets a sort-merge
    join (with skew splitting).
    """
    return lines.join(stage(rejected_files(lines), "rejected"), "file_name", "left_anti")
