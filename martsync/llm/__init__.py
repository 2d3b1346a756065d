"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in martsync depends on this package. It requires the ``llm`` extra.
"""
