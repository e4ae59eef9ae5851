"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to the stored tables.  Nothing outside this package imports it.
"""
