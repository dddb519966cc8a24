"""Readers and writers: input tables, archive files, keyed JSON and published datasets."""
