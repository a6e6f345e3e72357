"""Structured Streaming jobs that consume daily deliveries from a landing folder.

Bars may arrive years late and must still be processed, so there are no watermarks and state never expires.
Because the state is large, it is kept in Parquet tables rather than in Spark's state store. This lets it be
queried and bootstrapped from a warehouse, and each delivery reads little more than one row per ticker.
"""
