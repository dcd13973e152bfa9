"""Refresh planning: account settings, prior runs, filter fingerprints and refresh windows."""
