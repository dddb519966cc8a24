"""Batch search over the full-text index, and search quality metrics."""
