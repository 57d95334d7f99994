"""Batch vector, full-text and hybrid search and unranked filtering over tables of requests."""
