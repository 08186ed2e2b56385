"""Per-file and per-key profiling of landed invoice lines.

These answer operational questions before a load: what arrived, which
files would be rejected and why, which lines or whole files repeat, and
which business keys carry conflicting attributes.  All are group-bys with
partial aggregation; none orders or collects a file's lines in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import null_if_missing
from ledgerloom.functions.columns import with_parsed_fields
from ledgerloom.operators.validation import line_is_bad
from ledgerloom.schemas import DEFAULT_CUSTOMER_ID, SOURCE_FIELDS


def landed_files_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: size, invoice-date range, date style, verdict.

    The style is NULL where no invoice date can be read.
    """
    ts = F.col("_ts")
    parsed = ts.isNotNull()
    us = parsed & (F.col("_date_style") == "us")
    iso = parsed & (F.col("_date_style") == "iso")
    per_file = with_parsed_fields(lines).groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min(ts).alias("first_invoice_at"),
        F.max(ts).alias("last_invoice_at"),
        F.count_if(parsed).alias("_parsed"),
        F.count_if(us).alias("_us"),
        F.count_if(iso).alias("_iso"),
        F.count_if(line_is_bad()).alias("_bad"),
        F.count_distinct(null_if_missing("InvoiceNo")).alias("invoices"),
    )
    style = (
        F.when(F.col("_parsed") == 0, F.lit(None))
        .when(F.col("_us") == F.col("_parsed"), "us")
        .when(F.col("_iso") == F.col("_parsed"), "iso")
        .otherwise("mixed")
    )
    return per_file.select(
        "file_name",
        "landed_at",
        "lines",
        "first_invoice_at",
        "last_invoice_at",
        style.alias("date_style"),
        (F.col("_bad") == 0).alias("accepted"),
        "invoices",
    )


def line_content() -> F.Column:
    """The eight source fields as one value; NULLs compare equal inside it."""
    return F.struct(*[F.col(c) for c in SOURCE_FIELDS])


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, distinct line contents and lines that repeat another."""
    return (
        lines.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(line_content()).alias("distinct_lines"))
        .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines"))
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file an order-sensitive fingerprint of its content.

    Each line is hashed together with its line number under two different
    seeds, and the hashes are combined with XOR, which is commutative: the
    fingerprint is a partial aggregate and needs no sort of the file.  Two
    files get equal fingerprints when they have the same line count and the
    same fields at every line number (up to a 128-bit hash collision).
    """
    # The hash skips NULLs, so each field's absence is hashed beside it.
    fields = [F.col("line_no"), *[part for c in SOURCE_FIELDS for part in (F.col(c), F.col(c).isNull())]]
    h1 = F.xxhash64(*fields)
    h2 = F.xxhash64(F.lit("second-seed"), *fields)
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(h1).alias("fp1"),
        F.bit_xor(h2).alias("fp2"),
    )


def resent_file_detection(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier landed file line for line.

    Files are grouped by fingerprint; the earliest file of each group (by
    landed_at, then file_name) is the original and every later member is a
    candidate copy of it.  Grouping is an aggregation, so a group of many
    copies never turns into pairs.  Each candidate is then confirmed line by
    line against its original (a join on the original's name and line_no),
    so a fingerprint collision cannot produce a false match.
    """
    fp = file_fingerprints(lines)
    group = ["lines", "fp1", "fp2"]
    originals = fp.groupBy(*group).agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    candidates = (
        fp.join(originals, group)
        .filter(F.col("file_name") != F.col("_first.file_name"))
        .select("file_name", F.col("_first.file_name").alias("same_as"))
    )
    copy = lines.join(candidates, "file_name").select("file_name", "same_as", "line_no", line_content().alias("_c"))
    original = lines.select(F.col("file_name").alias("same_as"), "line_no", line_content().alias("_o"))
    mismatched = (
        copy.join(original, ["same_as", "line_no"], "left")
        .filter(~F.col("_c").eqNullSafe(F.col("_o")))
        .select("file_name")
        .distinct()
    )
    return candidates.join(mismatched, "file_name", "left_anti")


def product_description_conflicts(clean: DataFrame) -> DataFrame:
    """Stock codes with several descriptions, exactly and after normalising."""
    normalised = F.upper(F.regexp_replace(F.trim(F.col("Description")), " +", " "))
    return (
        clean.groupBy(F.col("StockCode").alias("stockcode"))
        .agg(
            F.count_distinct("Description").alias("descriptions_exact"),
            F.count_distinct(normalised).alias("descriptions_normalized"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("descriptions_exact") > 1)
    )


def customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Identified customers whose lines name more than one country."""
    return (
        clean.filter(F.col("CustomerID") != DEFAULT_CUSTOMER_ID)
        .groupBy(F.col("CustomerID").alias("customer_id"))
        .agg(
            F.count_distinct(F.struct("Country")).alias("countries"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("countries") > 1)
    )


LATENESS_BANDS = ((7, "on_time"), (30, "8-30d"), (90, "31-90d"), (365, "91-365d"))
DAY_MICROSECONDS = 24 * 3600 * 1_000_000


def late_lines_report(clean: DataFrame) -> DataFrame:
    """Per landed file and lateness band: lines and their amount.

    Lateness is the time from a line's invoice to its file's landing; up to
    7 times 24 hours counts as on time.  Cleaned lines of
    accepted files only.
    """
    days = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("landed_at")) / DAY_MICROSECONDS
    band = F.lit(">365d")
    for limit, label in reversed(LATENESS_BANDS):
        band = F.when(days <= limit, label).otherwise(band)
    return clean.groupBy("file_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("SalesAmount"), F.lit(0)).cast("decimal(38,4)").alias("amount"),
    )
