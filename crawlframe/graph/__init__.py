"""Iterative algorithms on the page and domain graphs, implemented with joins and aggregations."""
