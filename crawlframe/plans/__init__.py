"""Jobs that chain operators and store their results: full builds and incremental merges."""
