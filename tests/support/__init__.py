"""Test data builders, single-machine reference implementations of the jobs, and comparison helpers."""
