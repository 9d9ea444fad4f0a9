"""Batch DataFrame transformations that are independent of specific tables and column names."""
