"""Batch jobs that modify a chunk store. Each commits once, so it is always safe to rerun."""
