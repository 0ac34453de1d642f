"""Packing documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split (Ding et al., 2024). The packing plan is computed
from the histogram of piece lengths, and each piece is assigned to a sequence by its length and its
rank among the pieces of that length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.packing_plan import Pattern, plan_sequences
from tallyhouse.llm.positions import with_random_positions
from tallyhouse.llm.tables import materialize, text_bytes
from tallyhouse.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    offsets,
    slice_batches,
)
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.operators.frames import dataframe_from_rows, collect_ordered_list
from tallyhouse.operators.sizing import MAX_TASKS
from tallyhouse.session import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A slot assigns the pieces of one length with rank in [first_rank, end_rank) to consecutive
# sequences starting at first_sequence. Each gets per_sequence pieces, starting at first_offset.
_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long,"
    " first_offset long"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, seed: int = 0
) -> DataFrame:
    """Tokenize full texts and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian uint32), their checksum ``ids_crc32``,
    ``sequence_id`` (contiguous from 0) and ``offset`` in that sequence. When a document is split,
    its first piece holds the remainder and the others are full length.

    A null or empty text yields only the end token. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    tokenized = map_batches(
        texts,
        partial(_split_into_pieces, vocabulary=vocabulary, capacity=capacity),
        _PIECE_SCHEMA,
    )
    tokenized = tokenized.withColumn("ids_crc32", crc32("ids"))
    pieces = materialize(
        tokenized.withColumn("row_id", monotonically_increasing_id())
    ).rows

    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast: the number of patterns, and hence of slots, depends only on the capacity.
    slots = dataframe_from_rows(
        docs.sparkSession,
        _generate_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    with_slots = _rank_within_length(pieces, histogram, seed).join(
        broadcast(slots), "length"
    )
    return with_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        *tokenized.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The lengths let a trainer mask attention across document boundaries.
    """
    ordered_pieces = collect_ordered_list(
        struct("doc_id", "length", "ids"), "offset"
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(ordered_pieces)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _split_into_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Batches:
    for batch in slice_batches(batches):
        ids, lengths = vocabulary.encode(batch["text"])
        piece_counts = (lengths - 1) // capacity + 1
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - offsets(piece_counts)[doc_idx]
        start = np.maximum(
            0, lengths[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity
        )
        bounds = np.append(offsets(lengths)[doc_idx] + start, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }
        yield pa.record_batch(columns)


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], seed: int
) -> DataFrame:
    """Add each piece's ``rank`` within its length. Common lengths are spread over more buckets."""
    spark = pieces.sparkSession
    tokens_by_length = {length: length * count for length, count in histogram.items()}
    tokens_per_bucket = sum(tokens_by_length.values()) / min(
        MAX_TASKS, 8 * get_shuffle_partitions(spark)
    )
    bucket_rows = [
        (length, math.ceil(total / tokens_per_bucket))
        for length, total in tokens_by_length.items()
    ]
    bucket_counts = broadcast(
        dataframe_from_rows(spark, bucket_rows, "length long, lanes long")
    )
    with_bucket_counts = pieces.join(bucket_counts, "length")
    return with_random_positions(
        with_bucket_counts, "length", "rank", col("lanes"), seed
    )


def _generate_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    next_rank, next_sequence = Counter(), 0
    for pattern, copies in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * copies, per_sequence, next_sequence, offset
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        next_sequence += copies
