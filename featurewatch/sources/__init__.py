"""Readers for tables, JSON files and tree models, and storage for tables persisted across job runs."""
