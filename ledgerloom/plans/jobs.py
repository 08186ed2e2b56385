"""Ready-to-run jobs over a folder of stored tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds
``invoice_lines``, ``ingest_log`` and the stored ``wh_*`` star as Parquet.
Each returns a lazy DataFrame built from the whole tables; nothing is
sampled or capped except where the cap is the report (a top-k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import approx, baskets, customer_value, demand, files, quality, reports, returns, segments, sequences
from ledgerloom.operators.cleaning import (
    add_sales_amount,
    clean_lines,
    clean_sales,
    coerce_types,
    fill_defaults,
    parse_invoice_date,
)
from ledgerloom.operators.ingest_log import ingest_log_latest_status, load_audit
from ledgerloom.operators.keys import assign_surrogate_keys, extend_dimension
from ledgerloom.operators.star import (
    build_star as build_batch_star,
    dim_customer as batch_dim_customer,
    dim_date as batch_dim_date,
    dim_product as batch_dim_product,
    dim_timestamp as batch_dim_timestamp,
    extend_date_dimension,
    fact_sales as batch_fact_sales,
    star_lines,
)
from ledgerloom.operators.validation import accepted_lines, line_problems, rejected_files
from ledgerloom.session import scratch_folder, stage
from ledgerloom.schemas import CLEAN_COLUMNS, CUSTOMER_KEY, PRODUCT_KEY
from ledgerloom.sources.tables import StoredStar, ingest_log, invoice_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(invoice_lines(spark, tables_dir))


# Cleaning steps -----------------------------------------------------------


def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, defaulted lines of accepted files with their signed amount."""
    return _clean(spark, tables_dir).select(*CLEAN_COLUMNS)


def fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with customer and description defaults applied."""
    return fill_defaults(invoice_lines(spark, tables_dir)).select(
        "file_name", "line_no", "CustomerID", "Description"
    )


def add_sales_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact signed amount of every line whose quantity is a number."""
    return add_sales_amount(invoice_lines(spark, tables_dir)).select(
        "file_name", "line_no", "quantity_value", "unit_price", "SalesAmount"
    )


def coerce_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of accepted files cast to the cleaned types."""
    return coerce_types(accepted_lines(invoice_lines(spark, tables_dir))).select(
        "file_name", "line_no", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID"
    )


def parse_invoice_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed invoice timestamp of every line and whether it parsed."""
    return parse_invoice_date(invoice_lines(spark, tables_dir)).select(
        "file_name", "line_no", "InvoiceDate_ts", "parse_ok"
    )


# Batch star ---------------------------------------------------------------


def assign_surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs numbered 1..N by first appearance, with that line."""
    return assign_surrogate_keys(_clean(spark, tables_dir), PRODUCT_KEY, "ProductKey")


def dim_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported date table of the batch: one row per distinct invoice timestamp."""
    return batch_dim_timestamp(_clean(spark, tables_dir))


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of the batch: one row per day with an accepted line."""
    return batch_dim_date(_clean(spark, tables_dir))


def dim_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension of the batch with keys 1..N by first appearance."""
    return batch_dim_product(_clean(spark, tables_dir))


def dim_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension of the batch with keys 1..N by first appearance."""
    return batch_dim_customer(_clean(spark, tables_dir))


def _clean_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines checkpointed, for jobs that read them several times."""
    return stage(_clean(spark, tables_dir), "clean")


def fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the batch with fresh surrogate keys, one per accepted line."""
    clean = _clean_once(spark, tables_dir)
    return batch_fact_sales(clean, batch_dim_product(clean), batch_dim_customer(clean))


def build_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch star as facts joined back to their dimension rows."""
    return star_lines(build_batch_star(_clean_once(spark, tables_dir)))


def extend_product_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products plus the batch's unseen pairs, keyed after the stored maximum."""
    stored = StoredStar(spark, tables_dir)
    return extend_dimension(stored.dim_product, _clean(spark, tables_dir), PRODUCT_KEY, "ProductKey")


def extend_customer_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers plus the batch's unseen pairs, keyed after the stored maximum."""
    stored = StoredStar(spark, tables_dir)
    return extend_dimension(stored.dim_customer, _clean(spark, tables_dir), CUSTOMER_KEY, "CustomerKey")


def extend_date_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days plus the batch's days the warehouse lacks."""
    stored = StoredStar(spark, tables_dir)
    return extend_date_dimension(stored.dim_date, _clean(spark, tables_dir))


# Reports over the stored star ----------------------------------------------


def _report(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return getattr(reports, name)(StoredStar(spark, tables_dir))

    job.__name__ = f"{name}_job"
    job.__doc__ = getattr(reports, name).__doc__
    return job


overall_sales_summary_job = _report("overall_sales_summary")
monthly_sales_trends_job = _report("monthly_sales_trends")
customer_value_analysis_job = _report("customer_value_analysis")
customer_purchase_frequency_job = _report("customer_purchase_frequency")
top_performing_products_job = _report("top_performing_products")
product_sales_distribution_job = _report("product_sales_distribution")
seasonal_analysis_job = _report("seasonal_analysis")
day_of_week_patterns_job = _report("day_of_week_patterns")
customer_metrics_job = _report("customer_metrics")
customer_segmentation_job = _report("customer_segmentation")
invoice_totals_job = _report("invoice_totals")
net_revenue_by_month_job = _report("net_revenue_by_month")
returns_by_product_job = _report("returns_by_product")
monthly_revenue_growth_job = _report("monthly_revenue_growth")
top_products_per_month_job = _report("top_products_per_month")
customer_cohort_retention_job = _report("customer_cohort_retention")
country_year_rollup_job = _report("country_year_rollup")
anonymous_sales_share_job = _report("anonymous_sales_share")


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer key."""
    return segments.rfm_scores(StoredStar(spark, tables_dir))


def customer_segments_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means customer segments on recency, frequency and spend."""
    return segments.customer_segments_clustering(StoredStar(spark, tables_dir))


def approx_customers_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active customers per month."""
    return approx.approx_customers_per_month(StoredStar(spark, tables_dir))


def approx_line_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive line amounts per country."""
    return approx.approx_line_value_quantiles(StoredStar(spark, tables_dir))


def approx_top_products_by_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of fact rows, from bounded per-task summaries."""
    return approx.approx_top_products_by_lines(StoredStar(spark, tables_dir))


def reconcile_report_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-checks of revenue and customer totals between reports."""
    star = StoredStar(spark, tables_dir)

    def total(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.sum(column).cast("decimal(38,4)").alias("v"))

    customers = reports.positive_sales(star.fact).agg(
        F.count_distinct("CustomerKey").cast("decimal(38,4)").alias("v")
    )
    sides = [
        ("monthly_vs_overall_revenue", total(reports.monthly_sales_trends(star), "revenue"),
         total(reports.overall_sales_summary(star), "total_revenue")),
        ("seasonal_vs_weekday_revenue", total(reports.seasonal_analysis(star), "revenue"),
         total(reports.day_of_week_patterns(star), "revenue")),
        ("country_vs_weekday_revenue", total(reports.customer_value_analysis(star), "total_revenue"),
         total(reports.day_of_week_patterns(star), "revenue")),
        ("frequency_vs_customers", total(reports.customer_purchase_frequency(star), "customer_count"),
         customers),
    ]
    rows = None
    for name, left, right in sides:
        part = left.select(F.lit(name).alias("check_name"), F.lit("left").alias("side"), "v").unionByName(
            right.select(F.lit(name).alias("check_name"), F.lit("right").alias("side"), "v")
        )
        rows = part if rows is None else rows.unionByName(part)
    paired = rows.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "left", F.col("v"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("v"))).alias("right_value"),
    )
    return paired.select(
        "check_name",
        "left_value",
        "right_value",
        F.coalesce(F.col("left_value") == F.col("right_value"), F.lit(False)).alias("ok"),
    )


# Profiling and data quality -------------------------------------------------


def ingest_log_latest_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every file the ingest log mentions."""
    return ingest_log_latest_status(ingest_log(spark, tables_dir))


def landed_files_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: size, date range, date style, verdict."""
    return files.landed_files_inventory(invoice_lines(spark, tables_dir))


def duplicate_lines_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, lines that repeat another line of the same file."""
    return files.duplicate_lines_report(invoice_lines(spark, tables_dir))


def resent_file_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return files.resent_file_detection(invoice_lines(spark, tables_dir))


def product_description_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes carried under several descriptions."""
    return files.product_description_conflicts(_clean(spark, tables_dir))


def customer_country_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified customers whose lines name more than one country."""
    return files.customer_country_conflicts(_clean(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column before and after cleaning, accepted files only."""
    raw = accepted_lines(invoice_lines(spark, tables_dir))
    return quality.null_profile(raw, clean_lines(raw))


def row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows extracted, rejected, accepted and built into each star table."""
    lines = invoice_lines(spark, tables_dir)
    clean = stage(clean_sales(lines), "clean")
    star = build_batch_star(clean)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows")

    stages = [
        count("extracted", lines),
        count("rejected_files", rejected_files(lines)),
        count("accepted", clean),
        count("dim_timestamp", batch_dim_timestamp(clean)),
        count("dim_date", star.dim_date),
        count("dim_product", star.dim_product),
        count("dim_customer", star.dim_customer),
        count("fact_sales", star.fact),
    ]
    return quality.union_all(stages)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required values in raw lines and in the stored star."""
    star = StoredStar(spark, tables_dir)
    return quality.union_all(
        [
            quality.check_raw_not_null(invoice_lines(spark, tables_dir)),
            quality.check_not_null(star.dim_date, "wh_dim_date", ["FullDate"]),
            quality.check_not_null(star.dim_product, "wh_dim_product", ["StockCode"]),
            quality.check_not_null(star.dim_customer, "wh_dim_customer", ["CustomerID"]),
            quality.check_not_null(
                star.fact, "wh_fact_sales", ["InvoiceNo", "DateKey", "ProductKey", "CustomerKey"]
            ),
        ]
    )


def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or missing keys in stored dimensions and the batch date table."""
    star = StoredStar(spark, tables_dir)
    return quality.union_all(
        [
            quality.check_primary_key(star.dim_date, "wh_dim_date", ["DateKey"]),
            quality.check_primary_key(star.dim_product, "wh_dim_product", ["ProductKey"]),
            quality.check_primary_key(star.dim_product, "wh_dim_product", list(PRODUCT_KEY), business=True),
            quality.check_primary_key(star.dim_customer, "wh_dim_customer", ["CustomerKey"]),
            quality.check_primary_key(star.dim_customer, "wh_dim_customer", list(CUSTOMER_KEY), business=True),
            quality.check_primary_key(
                batch_dim_timestamp(_clean(spark, tables_dir)), "batch_dim_timestamp", ["DateKey"]
            ),
        ]
    )


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose keys have no dimension row."""
    star = StoredStar(spark, tables_dir)
    return quality.union_all(
        [
            quality.check_foreign_key(star.fact, star.dim_date, "DateKey", "wh_fact_sales"),
            quality.check_foreign_key(star.fact, star.dim_product, "ProductKey", "wh_fact_sales"),
            quality.check_foreign_key(star.fact, star.dim_customer, "CustomerKey", "wh_fact_sales"),
        ]
    )


def check_column_limits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than the warehouse column limits."""
    star = StoredStar(spark, tables_dir)
    return quality.union_all(
        [
            quality.check_column_limits(
                invoice_lines(spark, tables_dir), "invoice_lines", ["InvoiceNo", "StockCode", "Country"]
            ),
            quality.check_column_limits(star.dim_date, "wh_dim_date", ["Weekday"]),
            quality.check_column_limits(star.dim_product, "wh_dim_product", ["StockCode"]),
            quality.check_column_limits(star.dim_customer, "wh_dim_customer", ["Country"]),
            quality.check_column_limits(star.fact, "wh_fact_sales", ["InvoiceNo"]),
        ]
    )


def line_problems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line-level reason that rejects a landed file."""
    return line_problems(invoice_lines(spark, tables_dir))


def quarantine_bad_files(lines: DataFrame, quarantine_root: str) -> DataFrame:
    """Copy every line of rejected files to ``quarantine_root`` and list why.

    The quarantined lines keep file_name and line_no, so a corrected file
    can be replayed from them.
    Returns one row per (file_name, line_no, rule) with the raw field text.
    """
    bad = rejected_files(lines)
    lines.join(bad, "file_name", "left_semi").write.mode("overwrite").parquet(quarantine_root)
    return line_problems(lines)


def quarantine_bad_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected files' lines in a new folder and list the reasons."""
    return quarantine_bad_files(invoice_lines(spark, tables_dir), scratch_folder(spark, "quarantine"))


def batch_monthly_sales_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trends of the landed batch itself, before any load."""
    return reports.monthly_trends_of_lines(_clean(spark, tables_dir))


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged versus stored fact rows per load."""
    return load_audit(ingest_log(spark, tables_dir), StoredStar(spark, tables_dir).fact)


def late_lines_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landed file and lateness band."""
    return files.late_lines_report(_clean(spark, tables_dir))


def product_key_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_key_history(StoredStar(spark, tables_dir))


def price_change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_change_history(StoredStar(spark, tables_dir))


def returns_without_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["InvoiceNo", "DateKey", "ProductKey", "CustomerKey", "Quantity", "UnitPrice", "SalesAmount", "load_id"]
    return reports.returns_without_sale(StoredStar(spark, tables_dir)).select(*columns)


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs of the stored invoices, for cross-selling."""
    return baskets.products_bought_together(StoredStar(spark, tables_dir).fact)


def returns_matched_to_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored returns, charged to the days on which the units were bought."""
    return returns.returns_matched_to_purchases(StoredStar(spark, tables_dir).fact)


def price_paid_before_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored returned lines with the price last paid, to find refunds that are too high."""
    return returns.price_paid_before_return(StoredStar(spark, tables_dir).fact)


def forecast_product_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that each stored product should sell in the next three months."""
    return demand.forecast_product_demand(StoredStar(spark, tables_dir))


def purchase_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which the stored customers discovered products."""
    return sequences.purchase_sequences(StoredStar(spark, tables_dir))


def customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending expected of each stored customer in the coming year."""
    return customer_value.customer_lifetime_value(StoredStar(spark, tables_dir))
