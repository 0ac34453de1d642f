"""Uniform random shuffle into shards of exact sizes (Gustedt, 2008).

In a uniform permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution, so that matrix is sampled first. Each partition then
permutes its rows and assigns them to shards according to its row of the matrix, and each shard
permutes the rows it receives. Rows are exchanged once and processed only by built-in Spark
functions. Assignment is independent of row content, so there are no hot keys.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from tallyhouse.llm.positions import with_random_positions
from tallyhouse.llm.tables import nest_rows, materialize, unnest_rows
from tallyhouse.operators.search import with_leading_counts
from tallyhouse.operators.sizing import MAX_TASKS
from tallyhouse.session import get_shuffle_partitions

# Input partitions are coalesced as needed to keep the broadcast matrix within this size.
MATRIX_CELLS = 1 << 22
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, shard_count: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless position in its shard.

    Shard sizes differ by at most one row. Every row is assigned, including duplicates and rows with
    nulls; with fewer rows than shards, the last shards are empty. Existing ``shard`` and ``slot``
    columns are replaced. The shuffle is deterministic for the same seed and input partitions.
    """
    if not 0 < shard_count <= MATRIX_CELLS:
        raise ValueError(f"shard_count must be from 1 to {MATRIX_CELLS}")
    sharded = _assign_shards(
        _permute_within_partitions(df.coalesce(MATRIX_CELLS // shard_count), seed),
        shard_count,
        seed,
    )
    task_count = min(MAX_TASKS, 8 * get_shuffle_partitions(df.sparkSession))
    with_slots = with_random_positions(
        sharded, "shard", "slot", math.ceil(task_count / shard_count), seed
    )
    return unnest_rows(with_slots, "shard", "slot")


def write_shards(df: DataFrame, folder: str, shard_count: int, seed: int = 0) -> None:
    """Shuffle rows and write them to a new directory as Parquet, partitioned by shard."""
    shards = shuffle_into_shards(df, shard_count, seed)
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def communication_matrix(
    partition_sizes: Sequence[int], shard_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the partition-by-shard matrix of row counts for a uniform shuffle."""
    remaining = np.array(partition_sizes, np.int64)
    base_size, extra_rows = divmod(int(remaining.sum()), shard_count)
    matrix = np.zeros((len(remaining), shard_count), np.int64)
    for shard in range(shard_count):
        matrix[:, shard] = _sample_hypergeometric(
            remaining, base_size + (shard < extra_rows), rng
        )
        remaining -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per category among ``sample_size`` items sampled without replacement.

    NumPy's own sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of
    approximately the right size, and the difference is sampled recursively.
    """
    if sample_size == 0:
        return np.zeros_like(population)
    sampled = rng.binomial(population, sample_size / population.sum())
    surplus = int(sampled.sum()) - sample_size
    if surplus > 0:
        return sampled - _sample_hypergeometric(sampled, surplus, rng)
    return sampled + _sample_hypergeometric(population - sampled, -surplus, rng)


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``source`` partition and random ``rank`` in it, materialized to stay stable."""
    keyed = nest_rows(df, draw=xxhash64(lit(seed), monotonically_increasing_id()))
    row_id = monotonically_increasing_id().alias("row_id")
    permuted = materialize(
        keyed.sortWithinPartitions("draw").select("row", row_id)
    ).rows
    source = shiftright("row_id", _RANK_BITS)
    rank = col("row_id") % (1 << _RANK_BITS)
    return permuted.withColumns({"source": source, "rank": rank})


def _assign_shards(permuted: DataFrame, shard_count: int, seed: int) -> DataFrame:
    """Assign each partition's consecutive rank ranges to shards using the communication matrix."""
    sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    matrix = communication_matrix(
        list(sizes.values()), shard_count, np.random.default_rng(seed)
    )
    bounds = [
        {"source": source, "ends": ends}
        for source, ends in zip(sizes, matrix.cumsum(axis=1).tolist(), strict=True)
    ]
    parsed = from_json(
        lit(json.dumps(bounds)), "array<struct<source long, ends array<long>>>"
    )
    bounds_df = permuted.sparkSession.range(1, numPartitions=1).select(inline(parsed))

    predicates = {"shard": "get(ends, {index}) <= rank"}
    sharded = with_leading_counts(
        permuted.join(broadcast(bounds_df), "source"), shard_count, predicates
    )
    return sharded.select("row", "row_id", "shard")
