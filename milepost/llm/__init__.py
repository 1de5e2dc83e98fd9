"""Text corpus preparation for LLM training: filtering, deduplication, scoring, mixing and sharding.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in the library
depends on this package.
"""
