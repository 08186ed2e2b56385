"""Spark-native ETL and reporting for invoice-line sales data.

Landed CSV files of invoice lines are validated file by file, cleaned into
typed lines, modelled as a star schema (one fact, date/product/customer
dimensions), loaded incrementally into a Parquet warehouse, and reported on
with DataFrame and Spark SQL aggregations.  Everything runs as Spark jobs:
no step collects data to the driver or funnels a whole table through one task.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
