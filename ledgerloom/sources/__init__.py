"""Reading and writing: the stored tables, landed CSV files, the Parquet
warehouse and JDBC export."""
