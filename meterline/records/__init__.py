"""Ingest name and amount records from landed CSV files into a clean table and a reject table."""
