"""Parquet and CSV sinks that publish files atomically along with their run records."""
