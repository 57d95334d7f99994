"""LLM training data preparation. Nothing else in the library depends on this package."""
