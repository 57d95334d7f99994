"""Embedding models: callables that turn a list of texts into one vector per text."""
