"""Predefined jobs for a lender's tables and a game catalog archive.

Every job is a function of ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per
table. The ``*_sql`` modules define equivalent DuckDB queries that the tests use as reference results.
"""
