"""Deduplication, surrogate key generation and upserts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    count,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
ID_SHARDS = 16_384


def last_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the greatest ``order`` per key, adding the key's row count as ``copies``.

    Partial aggregation runs before the shuffle, so even a heavily duplicated key shuffles only
    one row per task.
    """
    value_columns = [name for name in df.columns if name not in key]
    last_row = max_by(struct(*value_columns), order).alias("_winner")
    grouped_df = df.groupBy(*key).agg(last_row, count("*").alias("copies"))
    return grouped_df.select(*key, "_winner.*", "copies")


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like ``last_per_key``, keeping the row with the smallest integer ``order``."""
    return last_per_key(df, key, bitwise_not(order))


def with_new_ids(
    df: DataFrame, key: Sequence[str], id_column: str, above: Column | int
) -> DataFrame:
    """Assign each key a unique surrogate id greater than ``above``.

    Keys are numbered within hash shards whose ids interleave. This avoids a global sort and is
    deterministic across clusters and retries, but leaves gaps in the sequence.
    """
    shard = pmod(xxhash64(*key), lit(ID_SHARDS))
    row_index = (
        row_number().over(Window.partitionBy(shard).orderBy(*key)).cast("bigint") - 1
    )
    return df.withColumn(id_column, row_index * ID_SHARDS + shard + 1 + above)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update: Collection[str],
) -> DataFrame:
    """Upsert rows with unique keys into a table, recording each outcome in ``load_action``.

    New keys are inserted with all their source columns. For existing keys only the ``update``
    columns are overwritten, even with null. Updating every column therefore replaces whole rows,
    and updating none is insert-only. Columns missing from ``source_df`` are treated as null in
    the source, and source-only columns are passed through.
    """
    source_columns = source_df.columns
    target_columns = target_df.columns

    def build_merge_expr(name: str) -> str:
        new_value = f"new.{name}" if name in source_columns else "NULL"
        use_source = "new._present" if name in update else "old._present IS NULL"
        return (
            name
            if name in key
            else f"IF({use_source}, {new_value}, old.{name}) AS {name}"
        )

    old_df = target_df.withColumn("_present", lit(True)).alias("old")
    new_df = source_df.withColumn("_present", lit(True)).alias("new")
    return old_df.join(new_df, list(key), "full").selectExpr(
        *map(build_merge_expr, target_columns),
        *(name for name in source_columns if name not in target_columns),
        f"CASE WHEN old._present IS NULL THEN '{INSERTED}'"
        f" WHEN new._present THEN '{UPDATED}' ELSE '{KEPT}' END AS load_action",
    )
