"""Load, clean, search and analyse snapshots of a scholarly catalogue with Spark."""

__version__ = "0.1.0"
