"""Tests for parsing bulk-load files. The chunks and malformed lines are synthetic."""

import math
import re
from datetime import datetime

import pytest
from findling.sources.load_files import read_load_files
from tests.helpers import (
    frame,
    get_query_plan,
    settings_of,
    write_files,
)

BASE_CHUNK = {
    "content_hash": "h",
    "source_file": "",
    "source_type": "md",
    "chunk_index": 0,
}
EDGE_CASE_CHUNKS = [
    {
        "content": "\\N",
        "embedding": [-0.0, 1e-45, 0.1, math.nan, -math.inf, None],
        "tags": ['a",\\', None, "NULL", "", "{\t}"],
        "ingested_at": datetime(2025, 3, 30, 2, 30, 0, 10),
    },
    {"content": "\\\\t\t\r\n\\n \0🙂\\", "embedding": [], "tags": [], "category": ""},
]
VALID_LINE = r"1 Text h [1,2] a.md \N md \N 0 \N \N {netz,alt} \N \N"


def dump(folder, lines):
    text = "\n".join(lines).replace(" ", "\t")
    return str(write_files(folder / "dump", {"a.tsv": text.encode()}))


def test_only_vectors_containing_nulls_are_reparsed(spark, tmp_path):
    valid_vectors = {
        "[1,2]": [1, 2],
        "[NULL,2]": [None, 2],
        "[NULL]": [None],
        "[]": [],
        r"\N": None,
    }
    malformed_vectors = ["[NULL,x]", "[null]", "[,]", "[1,2", "1,2]", "[", ""]
    lines = [
        VALID_LINE.replace("[1,2]", vector)
        for vector in [*valid_vectors, *malformed_vectors]
    ]
    parsed = read_load_files(spark, dump(tmp_path, lines))
    with settings_of(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        assert re.search(r"NOT exists\(.* OR forall\(", get_query_plan(parsed))
    actual = {row.fields[3]: (row.embedding, row.reason) for row in parsed.collect()}
    expected = {text: (vector, None) for text, vector in valid_vectors.items()}
    assert actual == expected | dict.fromkeys(malformed_vectors, (None, "embedding"))
