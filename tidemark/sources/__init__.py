"""Data sources: the data directory, landed pages and pulls, stored CSV and the remote source."""
