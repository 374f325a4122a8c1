"""commerce_lake: batch and streaming analytics for online-shop data on Apache Spark.

Raw shop tables (orders, order lines, products, stock counts, clickstream and
change-feed records, job logs) are cleaned into silver tables, summarised into
gold marts and served as dashboard, quality and monitoring reports. Every step
is a function from DataFrames to DataFrames, so Catalyst plans each query as a
whole and the same code runs on a laptop or a large cluster.
"""
