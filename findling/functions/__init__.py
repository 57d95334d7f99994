"""Column-level functions for text, German analysis, ranking, vectors, patterns and timestamps."""
