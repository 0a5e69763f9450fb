"""Cleaned views of the sources, shared across jobs. Each documents its grain."""
