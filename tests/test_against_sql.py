"""Compare the predefined queries with their DuckDB reference SQL on generated data."""

from importlib import import_module
from importlib.util import find_spec

import duckdb
import pytest

from findling.queries.catalog import RUNS
from findling.sources.tables import TABLE_SCHEMAS, table_path
from tests.helpers import assert_same_rows


def get_reference_sql(name):
    module = f"{RUNS[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture(scope="module")
def result_of(spark, data_dir, side_by_side):
    with side_by_side(lambda name: RUNS[name](spark, data_dir).toArrow()) as get_result:
        yield get_result


@pytest.mark.parametrize("name", [name for name in RUNS if get_reference_sql(name)])
def test_query_matches_reference_sql(result_of, database, name):
    result = result_of(name=name)
    expected = database.sql(get_reference_sql(name)).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist(), result.column_names)
