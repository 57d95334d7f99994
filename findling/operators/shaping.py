"""Conform DataFrames to a schema, and select the first or top N rows per group."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Number of salt buckets per group when the top-N limit cannot be applied before the shuffle.
_SALT_BUCKETS = 64


@cache
def column_types(schema: str) -> dict[str, str]:
    """Return the SQL type of each column in a DDL schema."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def get_ddl_schema(df: DataFrame, columns: Iterable[str]) -> str:
    """Return the DDL schema of the given columns."""
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in columns
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in column_types(schema).items()
        )
    )


def is_one_of(column: str, numbers: Iterable[int]) -> Column:
    """Like ``Column.isin``, but avoids sending thousands of integers to the JVM one at a time."""
    in_list = ", ".join(str(int(number)) for number in sorted(numbers))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression so that Spark cannot inline it into downstream filters or projections."""
    return F.explode(F.array(value))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, in ascending ``order_by`` order.

    Partial aggregation reduces a large group to one row per task before the shuffle.
    """
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    first_row = F.expr(
        f"min_by(struct({value_columns}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(first_row).select(*keys, "winner.*")


def top_n_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    limit: str | int,
    max_limit: int | None = None,
    rank: str = "hit_rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column.

    ``limit`` is an integer, or the name of a column whose maximum is ``max_limit``. Spark applies
    small limits within each task before the shuffle. For larger limits, groups are first salted
    and limited per bucket. Either way, no task receives an entire group.
    """
    max_rank = limit if isinstance(limit, int) else max_limit

    def rank_and_limit(frame: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return frame.withColumn(rank, row_number).filter(
            f"{rank} <= {max_rank} AND {rank} <= {limit}"
        )

    if max_rank > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, key, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return rank_and_limit(df, key)
