"""Running aggregates over groups that may be too large for one task, such as a file's lines.

The caller supplies a ``block`` column that increases with the sort order and splits each group
into blocks of bounded size. Each block is aggregated in its own window and combined with the
aggregate of the preceding blocks, which needs only one row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from tallyhouse.functions.cells import coalesce_zero


def with_preceding_max(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add each value's maximum over the group's preceding rows, or null if there are none."""
    return _with_preceding(rows, group, block, order, values, F.max, greatest)


def with_preceding_sum(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add each value's sum over the group's preceding rows, or 0 if there are none."""
    return _with_preceding(
        rows,
        group,
        block,
        order,
        values,
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
    )


def _with_preceding(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding.partitionBy(*group).orderBy(block)
    preceding_rows = preceding.partitionBy(*group, block).orderBy(*order)

    block_aggs = rows.groupBy(*group, block).agg(
        *(agg_fn(v).alias(n) for n, v in values.items())
    )
    prefix_aggs = block_aggs.withColumns(
        {name: agg_fn(name).over(preceding_blocks) for name in values}
    )
    return rows.join(prefix_aggs, [*group, block]).withColumns(
        {
            name: combine_fn(col(name), agg_fn(value).over(preceding_rows))
            for name, value in values.items()
        }
    )
