"""Brute-force Python reference model of the jobs, processing accounts, pulls and rows sequentially."""
