"""Jobs that turn crawled pages and documents into training data for language models.

Operators select only the columns they need, so extra input columns never cause name collisions.
Nothing else in the library depends on this package.
"""
