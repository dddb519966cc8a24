"""Models trained on the archive: link spam, soft 404s, page changes, relevance and topics."""
