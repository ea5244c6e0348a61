"""Catalogue reports on data quality, research output, impact and collaboration."""
