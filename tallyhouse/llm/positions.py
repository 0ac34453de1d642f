"""Random-order row numbering within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)


def with_random_positions(
    df: DataFrame, group_col: str, output_col: str, num_buckets: Column | int, seed: int
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by a hash of ``row_id``.

    The hash range is split into ``num_buckets`` buckets (the ``lane`` column). Each is sorted
    independently and offset by the row count of the preceding buckets, so the result does not
    depend on the bucket count. ``df`` is read twice and must be materialized. One row per bucket
    is broadcast, so the caller must bound the total number of buckets.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(output_col), lit(seed), "row_id"), 1)
    bucket = shiftright(shiftright("draw", 31) * num_buckets, 32)
    bucketed = df.withColumn("draw", row_hash).withColumn("lane", bucket)

    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("lane"))
    sizes = bucketed.groupBy(group_col, "lane").count()
    offsets = sizes.select(
        group_col, "lane", (running_total - col("count")).alias("lane_start")
    )

    rank_in_bucket = (
        row_number().over(
            Window.partitionBy(group_col, "lane").orderBy("draw", "row_id")
        )
        - 1
    )
    with_offsets = bucketed.join(broadcast(offsets), [group_col, "lane"])
    return with_offsets.select(
        *df.columns, (col("lane_start") + rank_in_bucket).alias(output_col)
    )
