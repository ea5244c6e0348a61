"""Restartable Structured Streaming jobs that keep datasets current between snapshots."""
