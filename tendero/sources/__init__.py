"""Readers and writers: Parquet tables, staged CSV, landed API responses,
keyed REST fetching and the stored (catalog) tables."""
