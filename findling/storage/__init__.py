"""Parquet tables with atomic commits, and the chunk store built on them."""
