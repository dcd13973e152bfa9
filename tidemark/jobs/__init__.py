"""Batch jobs that load, refresh, repair and convert the accounts' tables."""
