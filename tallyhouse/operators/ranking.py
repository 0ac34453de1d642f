"""Exact ranks and row numbers without sorting a large group in a single task.

A window function sends each group to a single task. Instead, input above the per-task row limit
is range-partitioned on its sort key using sampled bounds. Each range is ranked in its own window
and offset by the row count of the preceding ranges. Sampling only affects load balancing: any
choice of bounds gives the same ranks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    dense_rank,
    expr,
    from_json,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.checkpoints import Checkpoint, checkpoint
from tallyhouse.operators.frames import named
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.search import with_leading_counts
from tallyhouse.operators.sizing import rows_per_task

SAMPLES_PER_RANGE = 16


def with_global_ranks(
    source: Checkpoint,
    order: Sequence[str],
    group: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add rank columns within each group, sorting by ``order`` ascending with nulls first.

    * ``rows_before``: the number of rows that sort strictly earlier;
    * ``rows_through``: ``rows_before`` plus the current row and its ties;
    * ``group_rows``: the size of the group;
    * ``values_before``, if ``dense``: the number of distinct earlier values (one extra shuffle).
    """
    df = source.rows
    range_count = math.ceil(source.count / rows_per_task(df.sparkSession, source.count))
    if range_count <= 1:
        group_size = F.count("*").over(Window.partitionBy(*group))
        return df.withColumns(
            {**_window_ranks(group, order, dense), "group_rows": group_size}
        )

    ranged_df = _with_range_ids(df, [*group, *order], range_count / source.count)
    # Rows equal to a bound are all tied and need no sorting, so salt them to keep them distributed.
    salted_df = ranged_df.withColumn(
        "_salt", expr("IF(_range % 2 = 1, spark_partition_id(), 0)")
    )
    local_ranks = salted_df.withColumns(
        _window_ranks([*group, "_range", "_salt"], order, dense)
    )
    offsets = Lookup.of(_range_offsets(ranged_df, order, group, dense))
    return offsets.joined_to(local_ranks, [*group, "_range"]).selectExpr(
        *df.columns,
        "_rows_before + rows_before AS rows_before",
        "_rows_before + IF(_range % 2 = 1, _rows, rows_through) AS rows_through",
        *(["_values_before + values_before AS values_before"] if dense else []),
        "group_rows",
    )


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    above: Column | int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at ``above + 1``. ``order`` must be unique per row."""
    ranked_df = with_global_ranks(
        checkpoint(df.withColumn("_order", struct(*order))), ["_order"]
    )
    return ranked_df.select(
        *df.columns, (col("rows_before") + 1 + above).alias(output_column)
    )


def top_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with ``list_position``. Each task emits only its top rows."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).withColumn("list_position", position)


def top_rows_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with ``list_position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("list_position", position).filter(
        col("list_position") <= count
    )


def _window_ranks(
    group: Sequence[str], order: Sequence[str], dense: bool
) -> dict[str, Column]:
    window = Window.partitionBy(*group).orderBy(*order)
    ranks = {
        "rows_before": rank().over(window).cast("bigint") - 1,
        "rows_through": F.count("*").over(window),
    }
    if dense:
        ranks["values_before"] = dense_rank().over(window).cast("bigint") - 1
    return ranks


def _with_range_ids(
    df: DataFrame, columns: Sequence[str], bounds_per_row: float
) -> DataFrame:
    """Add a ``_range`` id that increases with the sort key: even between bounds, odd on a bound.

    A value frequent enough to overload a task is sampled as a bound and so gets its own range.
    """
    keyed_df = df.withColumn("_key", struct(*columns))
    sample_df = keyed_df.select("_key").sample(
        min(1.0, SAMPLES_PER_RANGE * bounds_per_row), seed=0
    )
    bounds_agg = F.filter(
        sort_array(collect_list("_key")), lambda _, i: i % SAMPLES_PER_RANGE == 0
    )
    bounds_json, bound_count = sample_df.agg(
        to_json(bounds_agg), size(bounds_agg)
    ).first()

    bounds = from_json(lit(bounds_json), ArrayType(keyed_df.schema["_key"].dataType))
    predicates = {"_passed": "get(_bounds, {index}) < _key"}
    indexed_df = with_leading_counts(
        keyed_df.withColumn("_bounds", bounds), bound_count, predicates
    )
    range_id_expr = "2 * _passed + int(get(_bounds, _passed) <=> _key) AS _range"
    return indexed_df.selectExpr(*df.columns, range_id_expr)


def _range_offsets(
    ranged_df: DataFrame, order: Sequence[str], group: Sequence[str], dense: bool
) -> DataFrame:
    """Return one row per group and range, with the range's size and offset within the group."""
    counts = {"_rows": F.count("*")}
    if dense:
        counts["_values"] = count_distinct(struct(*order))
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy("_range")
    offsets = {
        f"{name}_before": F.sum(name).over(running_window) - col(name)
        for name in counts
    }
    range_sizes = ranged_df.groupBy(*group, "_range").agg(*named(counts))
    return range_sizes.withColumns(
        {**offsets, "group_rows": F.sum("_rows").over(group_window)}
    )
