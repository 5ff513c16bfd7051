"""Readers and writers: raw tables in, keyed Parquet stores out."""
