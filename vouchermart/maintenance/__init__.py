"""Incremental table maintenance between refreshes, at a cost proportional to the change."""
