"""Column expressions for URLs, dates, digests, text and markup."""
