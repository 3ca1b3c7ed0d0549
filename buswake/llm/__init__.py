"""Text corpus preprocessing for language model training.

Documents are DataFrames with ``doc_id`` (bigint) and ``text`` columns. Nothing outside this package imports it.
"""
