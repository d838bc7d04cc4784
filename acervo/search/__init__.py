"""Cosine similarity over vector tables: exact search, indexed search and clustering.

Throughout this package, `queries` have a unique `query_id` and a `vector`, and `points` have a
`vector` and their key columns. All vectors must be non-zero and have the same dimension.
"""
