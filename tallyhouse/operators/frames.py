"""Helpers for building and combining DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, fields
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, via Arrow to avoid using Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def dataframe_from_records[T](
    spark: SparkSession, record_type: type[T], records: Iterable[T]
) -> DataFrame:
    """Create a DataFrame from dataclass instances with string, integer and boolean fields."""
    sql_types = {str: "string", int: "bigint", bool: "boolean"}
    ddl = ", ".join(
        f"{field.name} {sql_types[field.type]}" for field in fields(record_type)
    )
    return dataframe_from_rows(spark, map(astuple, records), ddl)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def collect_ordered_list(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values in ascending ``order_by`` order. The group size must be bounded."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``on`` columns using null-safe equality, keeping the left side's join keys."""
    renames = {name: f"_right_{name}" for name in on}
    conditions = (
        col(name).eqNullSafe(col(renamed)) for name, renamed in renames.items()
    )
    joined = left.join(
        right.withColumnsRenamed(renames), reduce(operator.and_, conditions), how
    )
    return joined.drop(*renames.values())


def first_position(array_column: str, candidates: Iterable[str]) -> Column:
    """Return the 1-based position in ``array_column`` of the first candidate that is present."""
    position_exprs = (
        f"array_position({array_column}, '{candidate}')" for candidate in candidates
    )
    return expr(f"int(get(array_remove(array({', '.join(position_exprs)}), 0), 0))")
