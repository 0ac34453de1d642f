"""Detect repeated word windows by grouping on their hashes.

A corpus has about as many windows as words, far too many to shuffle as rows. They are shuffled as
compressed blocks between equally sized groups, whose count is a power of two. Each shuffle derives
more bits of a window's group from its hash, so a group emits a few large blocks at any scale.

Each group *reduces* its windows before each shuffle and after the last: a window that also occurs
in the group under a smaller ``doc_id`` is replaced by a link to that occurrence. A window with many
occurrences under the smallest id, as in a highly repetitive text, is *hot*. These occurrences go to
a side output, and one representative is forwarded to look for an earlier document. This bounds
skew: no window reaches a group more than ``MAX_TIES`` times per sender, even if it makes up a third
of the corpus.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tables import materialize
from tallyhouse.llm.tasks import Batches, map_batches, run_starts, slice_batches
from tallyhouse.llm.words import hashed_windows

BITS_PER_SHUFFLE = 12
MAX_TIES = 64

_OCCURRENCE_FIELDS = {
    "hash": "<u8",
    "doc_id": "<i8",
    "row_id": "<i8",
    "position": "<i4",
}
_WINDOW_DTYPE = np.dtype([*_OCCURRENCE_FIELDS.items(), ("stands_in", "?")])
# Links a run of windows to the matching run at ``start`` in a source row, ``shift`` words earlier.
_LINK_DTYPE = np.dtype(
    [(name, "<i8") for name in ("row_id", "source_row", "shift", "start", "windows")]
)
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "windows": pa.binary(),
        "links": pa.binary(),
        "aside": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys([*_LINK_DTYPE.names, *_OCCURRENCE_FIELDS], pa.int64())
)


class Recurrences(NamedTuple):
    """Repeated windows, each covered by one of the ``runs`` or listed by row and hash in ``crowds``.

    ``runs`` has a ``row_id``, its ``source_row``, the ``start`` in the source and the number of
    ``windows``. ``crowds`` has ``hash``, ``doc_id``, ``row_id`` and ``position`` for each row in
    which a window is hot, and for an occurrence in an earlier document if there is one. It is None
    if there are no hot windows.
    """

    runs: DataFrame
    crowds: DataFrame | None


class _ReducedWindows(NamedTuple):
    windows: np.ndarray
    links: np.ndarray
    aside: np.ndarray


def recurring_runs(texts: DataFrame, width: int, group_bits: int) -> Recurrences:
    """Find runs of windows whose hashes occur consecutively in a text with a smaller ``doc_id``.

    ``texts`` must have a unique ``row_id``, a ``doc_id`` and a binary ``text``, all non-null.
    """
    groups = 1 << group_bits
    bit_offsets = range(0, max(group_bits, 1), BITS_PER_SHUFFLE)
    first_mask, *later_masks = [
        (((1 << BITS_PER_SHUFFLE) - 1) << offset) % groups for offset in bit_offsets
    ]

    emit_blocks = partial(
        _emit_window_blocks, width=width, groups=groups, mask=first_mask
    )
    blocks = map_batches(texts, emit_blocks, _SHUFFLE_BLOCK_SCHEMA)
    for mask in later_masks:
        blocks = _reshuffle_blocks(blocks, mask)
    reduced = blocks.groupBy("group").applyInArrow(
        _finalize_group, from_arrow_schema(_RESULT_SCHEMA)
    )
    results = materialize(reduced, aside=count("hash"))
    links = results.rows.where("hash IS NULL").select(*_LINK_DTYPE.names)
    hot_windows = results.rows.where("hash IS NOT NULL").select(*_OCCURRENCE_FIELDS)

    alignment_keys = ["row_id", "source_row", "shift"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    # Gaps and islands: contiguous links have skipped the same number of windows.
    with_gaps = links.withColumn(
        "skipped", col("start") + col("windows") - cumulative_windows
    )
    runs = with_gaps.groupBy(*alignment_keys, "skipped")
    merged = runs.agg(F.min("start").alias("start"), F.sum("windows").alias("windows"))
    has_hot_windows = results.observed["aside"] > 0
    return Recurrences(
        merged.drop("shift", "skipped"), hot_windows if has_hot_windows else None
    )


def _emit_window_blocks(
    batches: Batches, width: int, groups: int, mask: int
) -> Batches:
    for batch in slice_batches(batches):
        hashed = hashed_windows(map(bytes.split, batch["text"].to_pylist()), width)
        windows = np.zeros(len(hashed.hashes), _WINDOW_DTYPE)
        windows["hash"], windows["position"] = hashed.hashes, hashed.positions
        for name in ("doc_id", "row_id"):
            windows[name] = batch[name].to_numpy()[hashed.texts]
        group = xxh3_64_intdigest(str(batch["row_id"][0]).encode()) % groups
        yield from _build_shuffle_blocks(
            _reduce_windows(windows), group, mask
        ).to_batches()


def _reshuffle_blocks(blocks: DataFrame, mask: int) -> DataFrame:
    def reshuffle_group(arrived: pa.Table) -> pa.Table:
        return _build_shuffle_blocks(
            _merge_blocks(arrived), arrived["group"][0].as_py(), mask
        )

    return blocks.groupBy("group").applyInArrow(
        reshuffle_group, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )


def _finalize_group(arrived: pa.Table) -> pa.Table:
    _, links, hot_windows = _merge_blocks(arrived)
    tables = [
        pa.table({name: records[name].astype(np.int64) for name in names})
        for records, names in [
            (links, _LINK_DTYPE.names),
            (hot_windows, _OCCURRENCE_FIELDS),
        ]
    ]
    return pa.concat_tables(tables, promote_options="default")


def _merge_blocks(blocks: pa.Table) -> _ReducedWindows:
    """Reduce the windows in a group's blocks, keeping links and hot windows from earlier stages."""
    windows, links, hot_windows = (
        _deserialize_records(blocks[name].drop_null().to_pylist(), dtype)
        for name, dtype in [
            ("windows", _WINDOW_DTYPE),
            ("links", _LINK_DTYPE),
            ("aside", _WINDOW_DTYPE),
        ]
    )
    reduced = _reduce_windows(windows)
    return _ReducedWindows(
        reduced.windows,
        np.append(reduced.links, links),
        np.append(reduced.aside, hot_windows),
    )


def _reduce_windows(windows: np.ndarray) -> _ReducedWindows:
    """Link windows in later documents to their hash's first occurrence and split off hot windows."""
    by_hash = np.argsort(windows["hash"])
    is_same = np.diff(windows["hash"][by_hash]) == 0
    duplicates = np.union1d(by_hash[1:][is_same], by_hash[:-1][is_same])
    duplicates = duplicates[
        np.lexsort([windows[name][duplicates] for name in reversed(_OCCURRENCE_FIELDS)])
    ]

    starts = run_starts(windows["hash"][duplicates])
    first = np.arange(len(windows))
    first[duplicates] = np.repeat(
        duplicates[starts], np.diff(starts, append=len(duplicates))
    )
    is_later = windows["doc_id"] > windows["doc_id"][first]
    later = windows.compress(is_later)
    sources = windows.take(first[is_later])

    tied = duplicates[~is_later[duplicates]]
    is_representative = np.bincount(first[tied], minlength=len(windows)) > MAX_TIES
    hot_indices = tied[is_representative[first[tied]]]
    one_per_row = hot_indices[
        run_starts(windows["hash"][hot_indices], windows["row_id"][hot_indices])
    ]
    hot_windows = np.append(
        windows.take(one_per_row), sources.compress(later["stands_in"])
    )

    is_forwarded = ~is_later
    is_forwarded[hot_indices] = is_representative[hot_indices]
    forwarded = windows.compress(is_forwarded)
    forwarded["stands_in"] |= is_representative[is_forwarded]
    return _ReducedWindows(forwarded, _build_links(later, sources), hot_windows)


def _build_links(windows: np.ndarray, sources: np.ndarray) -> np.ndarray:
    links = np.empty(len(windows), _LINK_DTYPE)
    links["row_id"], links["source_row"] = windows["row_id"], sources["row_id"]
    links["shift"], links["start"] = (
        windows["position"] - sources["position"],
        sources["position"],
    )
    skipped = links["start"] - np.arange(len(links))
    starts = run_starts(links["row_id"], links["source_row"], links["shift"], skipped)
    runs = links.take(starts)
    runs["windows"] = np.diff(starts, append=len(links))
    return runs


def _build_shuffle_blocks(settled: _ReducedWindows, group: int, mask: int) -> pa.Table:
    """Partition windows by their masked hash bits. Links and hot windows stay in ``group``."""
    windows, links, hot_windows = settled
    buckets = (windows["hash"] & mask).astype(np.min_scalar_type(mask))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    target_groups = [
        group & ~mask | bucket for bucket in buckets[order[starts]].tolist()
    ]
    payloads = [
        _serialize_records(chunk) for chunk in np.split(windows.take(order), starts)[1:]
    ]
    side_outputs = (
        [_serialize_records(records), *[None] * len(payloads)]
        for records in (links, hot_windows)
    )
    return pa.table(
        [[group, *target_groups], [None, *payloads], *side_outputs],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _serialize_records(records: np.ndarray) -> bytes:
    """Compress records after transposing them into byte planes for a better compression ratio."""
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _deserialize_records(payloads: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    buffers = [b"", *map(zstandard.ZstdDecompressor().decompress, payloads)]
    planes = [
        np.frombuffer(buffer, np.uint8).reshape(kind.itemsize, -1) for buffer in buffers
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), kind)
