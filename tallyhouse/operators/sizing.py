"""Per-task row limits above which operators split their input."""

import math

from pyspark.sql import SparkSession

from tallyhouse.session import get_shuffle_partitions

SMALL_GROUP_SETTING = "spark.tallyhouse.smallGroupRows"
SMALL_GROUP_ROWS = 50_000
MAX_TASKS = 20_000


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is cheaper to process in one task than to split."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))


def rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the maximum number of rows to sort as one chunk, given ``row_count`` input rows.

    Chunks are a quarter of a shuffle partition, so that hash partitioning balances the load.
    """
    num_chunks = min(MAX_TASKS, 4 * get_shuffle_partitions(spark))
    return max(small_group_rows(spark), math.ceil(row_count / num_chunks))
