"""Predefined queries that run each job on a data directory, as functions of ``(spark, data_dir)``.

The directory holds the Parquet tables declared in ``findling.sources.tables`` and is never written
to. Jobs that modify the store work on a copy of ``document_chunks``. That copy and any indexes,
models or result tables stay in the session's shared directory until the application ends. To
persist them, run the same jobs with your own ``ChunkStore`` or use the CLI.

The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
