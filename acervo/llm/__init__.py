"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` (integer) and `text` columns. Unless documented
otherwise, null text is treated as empty, text is never truncated, empty input produces empty
output, and extra columns are ignored regardless of their names.
"""
