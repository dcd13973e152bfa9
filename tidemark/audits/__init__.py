"""Data quality reports for landed pages, run records and stored tables."""
