"""Input sources: Parquet tables, inbox folders, PDFs and JSON payloads."""
