"""Prepare a text corpus for training language models: filter, deduplicate, scan, archive, shard and pack it."""
