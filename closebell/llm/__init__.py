"""Text corpus preparation for language model training: scoring, deduplication, mixing and token output.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. They read only the
columns they reference, so extra columns can have any name. Null text is treated as an empty string.
"""
