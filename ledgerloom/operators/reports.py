"""Reports over a star (stored or freshly built).

Each report takes any object with ``fact``, ``dim_date``, ``dim_product``
and ``dim_customer`` DataFrames and returns a lazy DataFrame.  Column names
are lower case; money sums stay DECIMAL(38,4); means of money are the
decimal sum divided by the count, as doubles.

Three sales filters are in use, each report keeping its own:
positive quantity and price (``priced_sales``), positive quantity and
amount (``positive_sales``), and positive quantity at any price
(``sold_lines``).

Join strategy: the date dimension holds one row per calendar day, so its
size is bounded and it is broadcast.  Product and customer dimensions grow
with the data; their joins are left to adaptive execution, which
broadcasts them only when their measured size is under the threshold.
Distinct counts are exact and are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import WEEKDAYS
from ledgerloom.session import stage


def priced_sales(fact: DataFrame) -> DataFrame:
    """Lines with positive quantity and positive unit price."""
    return fact.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def positive_sales(fact: DataFrame) -> DataFrame:
    """Lines with positive quantity and positive amount."""
    return fact.filter((F.col("Quantity") > 0) & (F.col("SalesAmount") > 0))


def sold_lines(fact: DataFrame) -> DataFrame:
    """Lines with positive quantity, at any price."""
    return fact.filter(F.col("Quantity") > 0)


def money_mean(c) -> Column:
    """Mean of a decimal column: exact sum over count, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def with_dates(fact: DataFrame, dim_date: DataFrame, *cols: str) -> DataFrame:
    """Inner join of facts to the (bounded, broadcast) date dimension."""
    return fact.join(F.broadcast(dim_date.select("DateKey", *cols)), "DateKey")


def with_customers(fact: DataFrame, dim_customer: DataFrame, *cols: str) -> DataFrame:
    return fact.join(dim_customer.select("CustomerKey", *cols), "CustomerKey")


def overall_sales_summary(star) -> DataFrame:
    """One row of headline figures over positive-quantity, positive-price lines."""
    return priced_sales(star.fact).agg(
        F.count_distinct("InvoiceNo").alias("total_orders"),
        F.count_distinct("CustomerKey").alias("total_customers"),
        F.count_distinct("ProductKey").alias("total_products"),
        F.sum("SalesAmount").cast("decimal(38,4)").alias("total_revenue"),
        money_mean("SalesAmount").alias("avg_line_value"),
        F.sum(F.col("Quantity").cast("long")).alias("total_units_sold"),
    )


def monthly_sales_trends(star) -> DataFrame:
    """Orders, revenue, units and active customers per calendar month."""
    return (
        with_dates(priced_sales(star.fact), star.dim_date, "Year", "Month")
        .groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(
            F.count_distinct("InvoiceNo").alias("orders"),
            F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"),
            F.sum(F.col("Quantity").cast("long")).alias("units_sold"),
            F.count_distinct("CustomerKey").alias("active_customers"),
        )
        .orderBy("year", "month")
    )


def monthly_trends_of_lines(clean: DataFrame) -> DataFrame:
    """``monthly_sales_trends`` of cleaned lines that have no keys yet.

    A customer is a pair of CustomerID and Country, as in the dimension.
    """
    return (
        priced_sales(clean)
        .groupBy(F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month"))
        .agg(
            F.count_distinct("InvoiceNo").alias("orders"),
            F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"),
            F.sum(F.col("Quantity").cast("long")).alias("units_sold"),
            F.count_distinct(F.struct("CustomerID", "Country")).alias("active_customers"),
        )
        .orderBy("year", "month")
    )


def customer_value_analysis(star) -> DataFrame:
    """Customers, revenue, mean line value and orders per customer country."""
    return (
        with_customers(positive_sales(star.fact), star.dim_customer, "Country")
        .groupBy(F.col("Country").alias("country"))
        .agg(
            F.count_distinct("CustomerKey").alias("customer_count"),
            F.sum("SalesAmount").cast("decimal(38,4)").alias("total_revenue"),
            money_mean("SalesAmount").alias("avg_order_value"),
            F.count_distinct("InvoiceNo").alias("total_orders"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country"))
    )


def customer_purchase_frequency(star) -> DataFrame:
    """Histogram: how many customer keys have 1, 2, ... distinct invoices."""
    per_customer = (
        positive_sales(star.fact)
        .groupBy("CustomerKey")
        .agg(F.count_distinct("InvoiceNo").alias("customer_orders"))
    )
    return (
        per_customer.groupBy("customer_orders")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("customer_orders")
    )


def top_performing_products(star, n: int = 20) -> DataFrame:
    """The ``n`` (code, description) products with the highest revenue."""
    return (
        positive_sales(star.fact)
        .join(star.dim_product.select("ProductKey", "StockCode", "Description"), "ProductKey")
        .groupBy(F.col("StockCode").alias("stockcode"), F.col("Description").alias("description"))
        .agg(
            F.sum(F.col("Quantity").cast("long")).alias("total_quantity"),
            F.sum("SalesAmount").cast("decimal(38,4)").alias("total_revenue"),
            F.count_distinct("CustomerKey").alias("unique_customers"),
            money_mean("UnitPrice").alias("avg_unit_price"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("stockcode"), F.asc_nulls_first("description"))
        .limit(n)
    )


def product_revenue(star) -> DataFrame:
    """Per ProductKey with positive-quantity lines: sum of positive amounts."""
    positive_amount = F.when(F.col("SalesAmount") > 0, F.col("SalesAmount")).otherwise(F.lit(0))
    return (
        sold_lines(star.fact)
        .groupBy("ProductKey")
        .agg(F.sum(positive_amount).cast("decimal(38,4)").alias("total_revenue"))
    )


def product_sales_distribution(star, high: int = 10000, medium: int = 1000) -> DataFrame:
    """Products and revenue in High / Medium / Low value tiers."""
    revenue = F.col("total_revenue")
    tier = (
        F.when(revenue >= high, "High Value")
        .when(revenue >= medium, "Medium Value")
        .otherwise("Low Value")
    )
    return (
        product_revenue(star)
        .groupBy(tier.alias("product_tier"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("total_revenue").cast("decimal(38,4)").alias("tier_revenue"),
        )
        .orderBy(F.desc_nulls_first("tier_revenue"), "product_tier")
    )


def seasonal_analysis(star) -> DataFrame:
    """Revenue and orders per quarter and month, all years pooled."""
    return (
        with_dates(positive_sales(star.fact), star.dim_date, "Quarter", "Month")
        .groupBy(F.col("Quarter").alias("quarter"), F.col("Month").alias("month"))
        .agg(
            F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"),
            F.count_distinct("InvoiceNo").alias("orders"),
        )
        .orderBy("quarter", "month")
    )


def day_of_week_patterns(star) -> DataFrame:
    """Orders, revenue and mean line value per weekday, Monday first."""
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return (
        with_dates(positive_sales(star.fact), star.dim_date, "Weekday")
        .groupBy(F.col("Weekday").alias("weekday"))
        .agg(
            F.count_distinct("InvoiceNo").alias("orders"),
            F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"),
            money_mean("SalesAmount").alias("avg_order_value"),
        )
        .orderBy(order, "weekday")
    )


def customer_metrics(star) -> DataFrame:
    """Per customer key and country: last purchase day, invoices, spend."""
    positive = F.col("SalesAmount") > 0
    # Facts are reduced per key before customers are joined, so no task joins a large customer's lines.
    per_key = with_dates(sold_lines(star.fact), star.dim_date, "FullDate").groupBy("CustomerKey").agg(
        F.max("FullDate").alias("last_purchase_date"),
        F.count_distinct("InvoiceNo").alias("frequency"),
        F.sum(F.when(positive, F.col("SalesAmount")).otherwise(F.lit(0))).cast("decimal(38,4)").alias("monetary_value"),
        money_mean(F.when(positive, F.col("SalesAmount"))).alias("avg_order_value"),
    )
    return with_customers(per_key, star.dim_customer, "Country").select(
        F.col("CustomerKey").alias("customerkey"),
        F.col("Country").alias("country"),
        "last_purchase_date",
        "frequency",
        "monetary_value",
        "avg_order_value",
    )


def customer_segmentation(star) -> DataFrame:
    """Per country: customers and mean frequency, spend and line amount."""
    return (
        customer_metrics(star)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("frequency").cast("double")).alias("avg_purchase_frequency"),
            money_mean("monetary_value").alias("avg_customer_value"),
            F.avg("avg_order_value").alias("avg_order_size"),
        )
        .orderBy(F.desc_nulls_first("avg_customer_value"), F.asc_nulls_first("country"))
    )


# Reports beyond the nine published views.


def invoice_totals(star) -> DataFrame:
    """True per-invoice totals over every stored fact row."""
    totals = star.fact.groupBy(F.col("InvoiceNo").alias("invoice_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("long")).alias("units"),
        F.sum("SalesAmount").cast("decimal(38,4)").alias("amount"),
        F.count_distinct("CustomerKey").alias("customers"),
        F.min("DateKey").alias("first_datekey"),
    )
    return totals.select(
        "invoice_no",
        F.col("invoice_no").startswith("C").alias("is_cancellation"),
        "lines",
        "units",
        "amount",
        "customers",
        "first_datekey",
    )


def net_revenue_by_month(star) -> DataFrame:
    """Gross positive sales, returns and net revenue per calendar month."""
    amount = F.col("SalesAmount")
    gross = F.when((F.col("Quantity") > 0) & (amount > 0), amount).otherwise(F.lit(0))
    returns = F.when(F.col("Quantity") < 0, amount)
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        with_dates(star.fact, star.dim_date, "Year", "Month")
        .groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(
            F.coalesce(F.sum(gross).cast("decimal(38,4)"), zero).alias("gross_revenue"),
            F.coalesce(F.sum(returns).cast("decimal(38,4)"), zero).alias("returns_amount"),
            F.coalesce(F.sum(amount).cast("decimal(38,4)"), zero).alias("net_revenue"),
        )
        .orderBy("year", "month")
    )


def returns_by_product(star) -> DataFrame:
    """Returned versus sold units for every product with a return."""
    qty = F.col("Quantity").cast("long")
    per_key = (
        star.fact.groupBy("ProductKey")
        .agg(
            F.sum(F.when(qty < 0, -qty)).alias("returned_units"),
            F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0).cast("long")).alias("sold_units"),
        )
        .filter(F.col("returned_units").isNotNull())
    )
    return per_key.join(star.dim_product.select("ProductKey", "StockCode", "Description"), "ProductKey").select(
        F.col("ProductKey").alias("productkey"),
        F.col("StockCode").alias("stockcode"),
        F.col("Description").alias("description"),
        "returned_units",
        "sold_units",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
    )


def monthly_revenue_growth(star) -> DataFrame:
    """Month-over-month revenue change of the monthly trends report.

    The previous month is found by a join on a month index, so a month
    whose predecessor has no sales gets NULL rather than an older month.
    The table has one row per calendar month, so both sides are small.
    """
    monthly = monthly_sales_trends(star).select(
        "year", "month", "revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_idx")
    )
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return (
        monthly.join(prev, "_idx", "left")
        .select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))
        .orderBy("year", "month")
    )


def top_products_per_month(star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each calendar month.

    ``row_number() <= k`` over a per-month window lets Spark insert a
    group limit before the shuffle, so each task forwards at most ``k``
    products per month.
    """
    per_product = (
        with_dates(positive_sales(star.fact), star.dim_date, "Year", "Month")
        .groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("ProductKey").alias("productkey"))
        .agg(F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("revenue"), F.asc("productkey"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "productkey", "revenue")
    )


def customer_cohort_retention(star) -> DataFrame:
    """Active identified customers by first-purchase month and months since."""
    month = F.year("FullDate") * 12 + F.month("FullDate") - 1
    months = with_dates(positive_sales(star.fact), star.dim_date, "FullDate").select("CustomerKey", month.alias("m")).distinct()
    active = with_customers(months, star.dim_customer, "CustomerID").filter(F.col("CustomerID") != -1)
    # A customer has one row per active month, and is active in its first.
    cohort = F.min("m").over(Window.partitionBy("CustomerKey"))
    activity = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    starters = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    activity = activity.withColumn("cohort_size", starters.over(Window.partitionBy("cohort")))
    label = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return activity.select(
        label.alias("cohort_month"),
        F.col("months_since").cast("int"),
        "cohort_size",
        "active_customers",
    )


def country_year_rollup(star) -> DataFrame:
    """Revenue and orders per (country, year), per country, and overall.

    ``rollup`` computes all three levels in one aggregation; grouping_id
    tells a subtotal's NULL apart from a real NULL country.
    """
    lines = with_customers(
        with_dates(positive_sales(star.fact), star.dim_date, "Year"), star.dim_customer, "Country"
    )
    level = F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2)
    return (
        lines.rollup(F.col("Country").alias("country"), F.col("Year").alias("year"))
        .agg(
            F.sum("SalesAmount").cast("decimal(38,4)").alias("revenue"),
            F.count_distinct("InvoiceNo").alias("orders"),
            level.alias("level"),
        )
        .select("level", "country", "year", "revenue", "orders")
    )


def anonymous_sales_share(star) -> DataFrame:
    """Share of positive revenue per country from anonymous buyers (ID -1)."""
    amount = F.col("SalesAmount")
    lines = with_customers(positive_sales(star.fact), star.dim_customer, "Country", "CustomerID")
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        lines.groupBy(F.col("Country").alias("country"))
        .agg(
            F.sum(amount).cast("decimal(38,4)").alias("total_revenue"),
            F.coalesce(F.sum(F.when(F.col("CustomerID") == -1, amount)).cast("decimal(38,4)"), zero).alias(
                "anonymous_revenue"
            ),
        )
        .withColumn(
            "share",
            F.try_divide(F.col("anonymous_revenue").cast("double"), F.col("total_revenue").cast("double")),
        )
    )


REPORTS = {
    "overall_sales_summary": overall_sales_summary,
    "monthly_sales_trends": monthly_sales_trends,
    "customer_value_analysis": customer_value_analysis,
    "customer_purchase_frequency": customer_purchase_frequency,
    "top_performing_products": top_performing_products,
    "product_sales_distribution": product_sales_distribution,
    "seasonal_analysis": seasonal_analysis,
    "day_of_week_patterns": day_of_week_patterns,
    "customer_segmentation": customer_segmentation,
}


def product_key_history(star) -> DataFrame:
    """Per stored product key, its code and description and its first and last day sold.

    Reveals codes that were renamed, and keys that never sold.
    """
    sold = with_dates(sold_lines(star.fact), star.dim_date, "FullDate").groupBy("ProductKey").agg(
        F.min("FullDate").alias("first_sold"), F.max("FullDate").alias("last_sold")
    )
    return star.dim_product.join(sold, "ProductKey", "left").select(
        F.col("StockCode").alias("stockcode"),
        F.col("ProductKey").alias("productkey"),
        F.col("Description").alias("description"),
        "first_sold",
        "last_sold",
    )


def price_change_history(star) -> DataFrame:
    """Unit prices per product and month, and how they moved since its previous month.

    Changes are of the lowest and of the highest price, and NULL in a
    product's first month.  Zero and negative prices count.
    """
    prices = F.array_sort(F.collect_set("UnitPrice"))
    monthly = (
        with_dates(sold_lines(star.fact).filter(F.col("UnitPrice").isNotNull()), star.dim_date, "Year", "Month")
        .groupBy(F.col("ProductKey").alias("productkey"), F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(prices.alias("prices"), F.min("UnitPrice").alias("low"), F.max("UnitPrice").alias("high"))
    )
    by_month = Window.partitionBy("productkey").orderBy("year", "month")
    change = lambda name: (F.col(name) - F.lag(name).over(by_month)).cast("decimal(19,4)")
    return monthly.select(
        "productkey", "year", "month", "prices", change("low").alias("lowest_change"), change("high").alias("highest_change")
    )


def returns_without_sale(star) -> DataFrame:
    """Cancellation lines whose customer never bought the product on an earlier day.

    The first day of purchase per customer and product is enough to decide,
    so purchases are reduced to that before the join.
    """
    buyer = ["CustomerKey", "ProductKey"]
    # Written first: a join straight after the grouping could not split a busy buyer and product over several tasks.
    first_bought = stage(sold_lines(star.fact).groupBy(*buyer).agg(F.min("DateKey").alias("_first")), "first-bought")
    cancelled = star.fact.filter(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0))
    unexplained = F.col("_first").isNull() | (F.col("_first") >= F.col("DateKey"))
    return cancelled.join(first_bought, buyer, "left").filter(unexplained).select(*star.fact.columns)
