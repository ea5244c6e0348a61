"""Iterative graph algorithms over edge tables. Each iteration is materialized in the shared scratch directory."""
