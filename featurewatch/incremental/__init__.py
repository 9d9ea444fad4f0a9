"""Persisted results updated by incremental loads, and jobs that resume after an interruption."""
