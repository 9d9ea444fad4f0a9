"""Structured Streaming jobs that commit each micro-batch to a stored result as a single load."""
