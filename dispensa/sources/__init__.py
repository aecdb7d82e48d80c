"""Readers and writers: the feed's Parquet tables, headed CSV, published tables."""
