"""Lookup keys, text indexes and the searches that use them."""
