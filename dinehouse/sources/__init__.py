"""Readers of the raw inputs: the change-capture feed and daily snapshots."""
