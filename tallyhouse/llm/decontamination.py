"""Detect benchmark contamination in documents using MinHash containment search.

A document contains an item if it has a given fraction of the item's distinct word shingles. Jaccard
similarity is unsuitable here because a document may be a thousand times longer than an item.
Instead, as in LSH Ensemble (Zhu et al., 2016), the index is partitioned by set size and each
partition is tuned independently:

* An item's sketch is its k smallest shingle hashes, where k exceeds the number of missing shingles
  allowed for the partition's largest item. A document that contains the item therefore always
  matches enough of the sketch.
* A document's sketch for a partition is all its hashes up to the maximum hash in those sketches, so
  it grows with the document.

Candidates are verified against the actual words, so the result equals an all-pairs comparison.
The index is broadcast in size-bounded blocks, so the search never shuffles documents.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm.tables import nest_rows, materialize, text_bytes, unnest_rows
from tallyhouse.llm.tasks import (
    Batches,
    map_batches,
    to_record_batches,
    run_starts,
    slice_batches,
)
from tallyhouse.llm.words import Windows, hashed_windows
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookups import Lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Extra hashes per sketch beyond what full recall requires, to reduce false positives.
SPARE_HASHES = 3
BLOCK_BYTES = 32 << 20

_NO_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "text": pa.binary(),
        "size_class": pa.int64(),
        "sketch": pa.binary(),
        "needed": pa.int64(),
    }
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "text_hash", "item_id", "shared_shingles", "item_shingles"], "int64"
    )
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio,
    ``containment``. Case and ASCII punctuation are ignored. On either side, text that is null or
    shorter than one shingle never matches. Null ids are preserved, duplicate rows are each
    reported, and other columns are ignored.
    """
    matches = _find_matches(
        docs, benchmark, _ShingleSearch.of(shingle_words, threshold)
    ).drop("text_hash")
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` and return the rest unchanged.

    Rows with a duplicate or null ``doc_id`` are each evaluated on their own text.
    """
    join_keys = ["doc_id", "text_hash"]
    matches = _find_matches(
        docs, benchmark, _ShingleSearch.of(shingle_words, threshold)
    )
    keyed_df = nest_rows(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64(text_bytes())
    )
    return unnest_rows(
        Lookup.of(matches.select(*join_keys).distinct()).joined_to(
            keyed_df, join_keys, "left_anti"
        )
    )


@dataclass(frozen=True)
class _ShingleSearch:
    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> Self:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )
        return cls(shingle_words, Fraction(str(threshold)))

    def may_lack(self, shingle_count: int) -> int:
        """Return how many item shingles a document can miss and still meet the threshold."""
        return shingle_count - math.ceil(self.threshold * shingle_count)

    def windows(self, texts: list[bytes]) -> Windows:
        return hashed_windows(map(_words, texts), self.shingle_words)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = _words(text)
        return set(
            zip(*(words[offset:] for offset in range(self.shingle_words)), strict=False)
        )


class _SketchIndex:
    """Inverted index from sketch hash to item, for items of similar size."""

    def __init__(self, items: pa.Table):
        self.items = items
        self._needed = items["needed"].to_numpy()
        sketches = [
            np.frombuffer(sketch, "<u8") for sketch in items["sketch"].to_pylist()
        ]
        hashes = np.concatenate(sketches)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = np.repeat(np.arange(len(items)), [len(s) for s in sketches])[
            order
        ]

    def candidates(self, windows: Windows) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, item indices) for each text with enough sketch hits on those items."""
        in_range = np.flatnonzero(windows.hashes <= self._hashes[-1])
        hashes = windows.hashes[in_range]
        hits = in_range[self._hashes[np.searchsorted(self._hashes, hashes)] == hashes]
        for doc_hits in np.split(hits, run_starts(windows.texts[hits]))[1:]:
            hit_hashes = np.unique(windows.hashes[doc_hits])
            bounds = (
                np.searchsorted(self._hashes, hit_hashes, side)
                for side in ("left", "right")
            )
            postings = np.concatenate(
                [self._owners[a:b] for a, b in zip(*bounds, strict=True)]
            )
            item_indices, hit_counts = np.unique(postings, return_counts=True)
            if len(
                candidate_indices := item_indices[
                    hit_counts >= self._needed[item_indices]
                ]
            ):
                yield int(windows.texts[doc_hits[0]]), candidate_indices


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: _ShingleSearch
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    size_bytes = F.sum(length("text") + length("sketch") + 32)
    sketches = map_batches(items, partial(_sketch_items, search=search), _ITEM_SCHEMA)
    index = materialize(
        sketches.withColumn("row_id", monotonically_increasing_id()), size=size_bytes
    )
    block_count = max(1, math.ceil((index.observed["size"] or 0) / BLOCK_BYTES))

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    match_dfs = []
    for block in range(block_count):
        block_df = index.rows.filter(
            pmod(xxhash64("row_id"), lit(block_count)) == block
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block_df.toArrow())
        scan = partial(_scan_documents, items=broadcast_items, search=search)
        match_dfs.append(materialize(map_batches(texts, scan, _MATCH_SCHEMA)).rows)
        broadcast_items.destroy()
    return union_all(match_dfs)


def _sketch_items(batches: Batches, search: _ShingleSearch) -> Batches:
    def build_sketches(batch: pa.RecordBatch) -> Iterator[tuple]:
        for item in batch.to_pylist():
            if shingle_count := len(search.shingles(item["text"])):
                size_class = 1 << (shingle_count - 1).bit_length()
                hashes = np.unique(search.windows([item["text"]]).hashes).astype("<u8")
                sketch = hashes[: search.may_lack(size_class) + SPARE_HASHES]
                min_hits = len(sketch) - search.may_lack(shingle_count)
                yield item["item_id"], item[
                    "text"
                ], size_class, sketch.tobytes(), min_hits

    for batch in slice_batches(batches):
        yield from to_record_batches(build_sketches(batch), _ITEM_SCHEMA)


def _scan_documents(
    batches: Batches, items: Broadcast, search: _ShingleSearch
) -> Batches:
    size_classes = pc.unique(items.value["size_class"]).to_pylist()
    partitions = [
        _SketchIndex(items.value.filter(pc.field("size_class") == c))
        for c in size_classes
    ]
    for batch in slice_batches(batches):
        yield from to_record_batches(
            _verify_candidates(batch, partitions, search), _MATCH_SCHEMA
        )


def _verify_candidates(
    docs: pa.RecordBatch, partitions: list[_SketchIndex], search: _ShingleSearch
) -> Iterator[tuple]:
    texts = docs["text"].to_pylist()
    windows = search.windows(texts)
    candidates = defaultdict(list)
    for partition in partitions:
        for doc_index, item_indices in partition.candidates(windows):
            candidates[doc_index].append((partition, item_indices))

    for doc_index, doc_candidates in candidates.items():
        doc_shingles = search.shingles(texts[doc_index])
        key = docs["doc_id"][doc_index].as_py(), docs["text_hash"][doc_index].as_py()
        for partition, item_indices in doc_candidates:
            for item in partition.items.take(item_indices).to_pylist():
                item_shingles = search.shingles(item["text"])
                shared_count = len(item_shingles & doc_shingles)
                if len(item_shingles) - shared_count <= search.may_lack(
                    len(item_shingles)
                ):
                    yield *key, item["item_id"], shared_count, len(item_shingles)


def _words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NO_PUNCTUATION)
        .split()
    )
