"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains the Parquet
tables ``listing_feed``, ``sold_feed``, ``sold_delta``, ``export_files`` and ``weekly_rates``.

Queries that write tables also take ``output``, the destination directory. It defaults to a
scratch directory that exists for the lifetime of the Spark application.
"""
