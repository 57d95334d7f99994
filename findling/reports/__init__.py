"""Read-only reports on the store, its files and its vocabulary."""
