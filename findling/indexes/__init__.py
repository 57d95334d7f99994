"""Derived index tables that let searches avoid a full scan of the store."""
