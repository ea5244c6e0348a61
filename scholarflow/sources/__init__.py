"""Readers for snapshot folders, merge lists and Parquet copies of the catalogue."""
