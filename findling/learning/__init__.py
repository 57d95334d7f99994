"""Search evaluation against relevance judgements, and models trained on the store's data."""
