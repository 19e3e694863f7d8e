"""Readers and writers for text folders, Parquet tables and incrementally updated tables."""
