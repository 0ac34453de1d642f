"""Similarity join on 64-bit fingerprints by Hamming distance.

Each fingerprint is indexed in one bucket per part (a subset of its bits) and probes the buckets
within the thresholds that ``pigeonhole`` allocates to it. Joining on the bucket yields candidate
pairs, which are then filtered by exact distance.

Hot buckets are excluded from the join. Their fingerprints are instead expanded to all values within
half the maximum distance: two fingerprints match if and only if they share such a midpoint, and the
number of fingerprints per midpoint is bounded.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    struct,
    when,
)

from tallyhouse.llm import pigeonhole
from tallyhouse.llm.pigeonhole import BITS, Bits, CostModel, bit_flip_masks
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.operators.checkpoints import Checkpoint
from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.operators.lookups import Lookup

# Skew threshold: a bucket with more index and probe rows than this is treated as hot.
CROWD = 1024
# The number of probes and midpoints grows steeply with the distance.
MAX_SUPPORTED_DISTANCE = 6


def find_hamming_links(fingerprints: Checkpoint, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within ``max_distance``.

    Any two values within that distance are connected, either directly or, in a hot bucket,
    through a third value.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    values = fingerprints.rows.select("fingerprint")
    model = _fit_cost_model(values, fingerprints.count, max_distance)
    allocate = partial(_allocate_thresholds, model=model)
    allocated = materialize(
        map_batches(values, allocate, "fingerprint long, part long, threshold long")
    )

    bucket_keys = ["part", "key"]
    bucketed = _explode_to_buckets(allocated.rows, model.parts, max_distance)
    hot_buckets = Lookup.of(
        bucketed.groupBy(*bucket_keys).count().filter(col("count") > CROWD)
    )
    non_skewed = hot_buckets.joined_to(bucketed, bucket_keys, "left_anti")
    probes = non_skewed.filter("is_probe").select(
        *bucket_keys, col("fingerprint").alias("a")
    )
    indexed = non_skewed.filter("NOT is_probe").select(
        *bucket_keys, col("fingerprint").alias("b")
    )
    verified = probes.join(indexed, bucket_keys).filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )

    skewed = (
        hot_buckets.joined_to(bucketed, bucket_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return verified.select("a", "b").union(_links_at_midpoints(skewed, max_distance))


def _fit_cost_model(
    fingerprints: DataFrame, row_count: int, max_distance: int
) -> CostModel:
    """Fit the model on all fingerprints, with parts wide enough that typical buckets aren't hot."""
    candidates = range(1, max_distance + 2)
    part_count = max(
        n for n in candidates if n <= 2 or row_count / 2 ** (BITS // n) <= CROWD / 4
    )
    products = _sum_counts(fingerprints, pigeonhole.bit_products)
    parts = pigeonhole.group_correlated_bits(products, row_count, part_count)
    counts = _sum_counts(fingerprints, partial(pigeonhole.segment_counts, parts=parts))
    return CostModel.of(parts, counts, max_distance)


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``count_fn`` returns for each batch of fingerprints."""
    zeros = count_fn(np.zeros(0, np.int64))

    def sum_partition(batches: Batches) -> Batches:
        subtotal = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), zeros
        )
        yield pa.record_batch({"cell": np.arange(subtotal.size), "n": subtotal.ravel()})

    cells = (
        map_batches(fingerprints, sum_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    total = zeros.copy()
    for cell, n in cells.collect():
        total.flat[cell] = n
    return total


def _allocate_thresholds(batches: Batches, model: CostModel) -> Batches:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for part, thresholds in enumerate(model.thresholds(values)):
            parts = np.full(len(values), part)
            yield pa.record_batch(
                {"fingerprint": values, "part": parts, "threshold": thresholds}
            )


def _explode_to_buckets(
    allocated: DataFrame, parts: Sequence[Bits], max_distance: int
) -> DataFrame:
    """Emit an index row per fingerprint and part, plus a probe per bucket within the threshold."""
    mask_rows = []
    for part, bits in enumerate(parts):
        mask = _to_signed(sum(1 << bit for bit in bits))
        for threshold in range(-1, max_distance + 1):
            flips = [
                flip
                for count in range(threshold + 1)
                for flip in bit_flip_masks(bits, count)
            ]
            mask_rows.append((part, threshold, mask, 0, False))
            mask_rows.extend(
                (part, threshold, mask, _to_signed(flip), True) for flip in flips
            )
    schema = "part long, threshold long, mask long, flip long, is_probe boolean"
    masks = broadcast(dataframe_from_rows(allocated.sparkSession, mask_rows, schema))
    expanded = allocated.join(masks, ["part", "threshold"])
    return expanded.selectExpr(
        "part", "(fingerprint & mask) ^ flip AS key", "fingerprint", "is_probe"
    )


def _links_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints sharing a midpoint to the smallest within ``max_distance // 2`` of it."""
    radius = max_distance // 2
    distances = range(max_distance - radius + 1)
    flip_rows = [
        (_to_signed(flip), n <= radius)
        for n in distances
        for flip in bit_flip_masks(range(BITS), n)
    ]
    flips = dataframe_from_rows(
        fingerprints.sparkSession, flip_rows, "flip long, is_near boolean"
    )
    flip_array = flips.agg(collect_list(struct("*"))).scalar()
    expanded = fingerprints.select("fingerprint", inline(flip_array))
    midpoint_window = Window.partitionBy(expr("fingerprint ^ flip"))
    representative = F.min(when(col("is_near"), col("fingerprint"))).over(
        midpoint_window
    )
    return expanded.select(
        representative.alias("a"), col("fingerprint").alias("b")
    ).filter("a != b")


def _to_signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
