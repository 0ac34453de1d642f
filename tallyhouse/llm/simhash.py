"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Fingerprints are deduplicated first, so exact copies add no search cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming_links import find_hamming_links
from tallyhouse.llm.tables import nest_rows, materialize, text_bytes, unnest_rows
from tallyhouse.llm.tasks import Batches, map_batches, slice_batches
from tallyhouse.operators.lookups import Lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. A row with a null ``doc_id`` links others as usual, and ``component_id`` is null only
    if every ``doc_id`` in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _group_representatives(fingerprints, max_distance).joined_to(
        fingerprints, ["fingerprint"], "left"
    )
    component_id = coalesce("keeper.doc_id", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last; a hash of the text breaks ties.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    candidates = _group_representatives(fingerprints, max_distance).joined_to(
        fingerprints, ["fingerprint"]
    )
    is_representative = expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
    )
    key_stats = candidates.groupBy(*_KEY).agg(
        F.max(is_representative).alias("stays"), count("*").alias("copies")
    )
    duplicates = materialize(
        key_stats.filter("NOT stays OR copies > 1"), repeated=count_if("stays")
    )

    keyed = nest_rows(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64(text_bytes())
    )
    deduped = Lookup.of(duplicates.rows.select(*_KEY)).joined_to(
        keyed, _KEY, "left_anti"
    )
    if duplicates.observed["repeated"]:
        repeated_keys = Lookup.of(duplicates.rows.filter("stays").select(*_KEY))
        deduped = deduped.unionByName(
            repeated_keys.joined_to(keyed, _KEY, "left_semi").dropDuplicates(_KEY)
        )
    return unnest_rows(deduped)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority), signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs a word")
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    batch_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return materialize(
        map_batches(hashed, batch_fn, "doc_id long, text_hash long, fingerprint long")
    ).rows


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.select(_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> Lookup:
    """Map each ``fingerprint`` in a multi-row group to the key of the group's first row."""
    first_key = F.min(struct(isnull("doc_id").alias("has_no_id"), *_KEY)).alias("first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_key, count("*").alias("copies"))
    )
    components = connected_components(find_hamming_links(distinct, max_distance))

    labelled = distinct.rows.join(
        components.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    grouped = labelled.filter("label IS NOT NULL OR copies > 1")
    members = materialize(
        grouped.withColumn("label", coalesce("label", "fingerprint"))
    ).rows
    representatives = Lookup.of(
        members.groupBy("label").agg(F.min("first").alias("keeper"))
    )
    return Lookup.of(
        representatives.joined_to(members, ["label"]).select("fingerprint", "keeper")
    )
