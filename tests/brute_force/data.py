"""Helpers for reading and manipulating a data directory's tables as lists of dictionaries."""

from functools import cache

import pyarrow.parquet as pq


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_deduplicated(data_dir, name):
    """Read a log table, deduplicating redelivered rows by the first column."""
    return list(
        {next(iter(row.values())): row for row in table(data_dir, name)}.values()
    )


def stored(data_dir):
    return table(data_dir, "document_chunks")


def calls(data_dir, kind):
    return [
        call
        for call in read_deduplicated(data_dir, "file_calls")
        if call["call_kind"] == kind
    ]


def read_logged_searches(data_dir, *kinds):
    return [
        call
        for call in read_deduplicated(data_dir, "search_log")
        if call["search_kind"] in kinds
    ]


def get_deleted_file_hashes(data_dir):
    return values(calls(data_dir, "delete"), "file_hash")


def values(rows, column):
    return {row[column] for row in rows} - {None}


def group_rows(rows, *columns):
    groups = {}
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups.setdefault(key[0] if len(columns) == 1 else key, []).append(row)
    return groups


def sort_rows(rows, *columns):
    return sorted(rows, key=lambda row: [row[column] for column in columns])


def select_columns(row, *columns):
    return {column: row[column] for column in columns}
