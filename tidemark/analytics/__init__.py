"""Downstream analytics on the stored tables: spend, vehicles, readings, contacts and ML models."""
