"""Batch ingestion of raw snapshot files and incoming records into clean, typed datasets."""
