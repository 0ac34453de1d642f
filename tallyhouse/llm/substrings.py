"""Exact substring deduplication: remove passages found in an earlier document (Lee et al., 2022).

1. Window hashes identify candidate passages where a document repeats an earlier one.
2. The words of those passages are fetched from the earlier documents.
3. The corpus is partitioned into shards of a few megabytes. Each builds an Aho-Corasick automaton
   from its candidate passages and streams all its documents through it, so a document is scanned
   by a single automaton regardless of corpus size.

Only exact word-for-word matches are removed. A 64-bit hash collision can therefore never remove a
word; at worst it causes a single window to be missed.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.recurrences import recurring_runs
from tallyhouse.llm.tables import nest_rows, materialize, text_bytes, unnest_rows
from tallyhouse.llm.tasks import Batches, map_batches, to_record_batches, slice_batches
from tallyhouse.operators.lookups import Lookup

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
# Longer passages are split into overlapping chunks to keep the automata shallow.
PASSAGE_WINDOWS = 256

_ROW_OVERHEAD_BYTES = 64
_PASSAGE_SCHEMA = pa.schema(
    {"asker": pa.int64(), "source_id": pa.int64(), "passage": pa.binary()}
)
_RESULT_SCHEMA = "trimmed binary, n_words long, n_removed long, removed array<struct<start long, words long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, and remaining words keep their trailing
    whitespace. Adds ``n_words`` (input word count), ``n_removed`` and ``removed`` (spans given as
    zero-based first word and word count), replacing any columns of the same name.

    All rows are preserved. A null text stays null and has no words. Rows that share a ``doc_id``
    are not deduplicated against each other, and a row with a null ``doc_id`` is neither trimmed nor
    used as a source. Rows with the same id and text are searched only once.
    """
    if window_words < 1:
        raise ValueError("A window needs a word")
    total_bytes = F.sum(F.length(text_bytes("row.text")) + _ROW_OVERHEAD_BYTES)
    corpus = materialize(
        nest_rows(docs, row_id=monotonically_increasing_id()), size=total_bytes
    )
    shard_bits = ((corpus.observed["size"] or 0) // SHARD_BYTES).bit_length()
    trim = partial(_trim_rows, window_words=window_words, shard_bits=shard_bits)

    doc_id = col("row.doc_id").cast("long")
    duplicate_ids = (
        corpus.rows.groupBy(doc_id.alias("doc_id")).count().where("count > 1").dropna()
    )
    if duplicate_ids.isEmpty():
        # Every window is shuffled with both ids, and two equal ids compress to the size of one.
        trimmed = trim(corpus.rows.withColumn("row_id", coalesce(doc_id, "row_id")))
    else:
        trimmed = _trim_with_deduplication(corpus.rows, trim)
    rewritten = trimmed.withColumn(
        "text", coalesce(col("trimmed").cast("string"), "row.text")
    )
    return unnest_rows(rewritten, "text", "n_words", "n_removed", "removed")


class PassageAutomaton:
    """Aho-Corasick passage matcher that encodes each word as a two-character code.

    The library scans a node's edges linearly, so one character per word would make the root slow.
    The two characters come from disjoint ranges, so a match cannot begin inside a code.
    """

    _FIRST_LETTERS = 32
    _OTHER_WORD = "\0\0"

    def __init__(self, passages: Iterable[tuple[bytes, int]]):
        """Build the automaton from pairs of a passage and its source ``doc_id``."""
        earliest_sources = dict(sorted(passages, key=lambda passage: -passage[1]))
        vocabulary = set().union(*map(bytes.split, earliest_sources))
        self._codes = {word: self._code(index) for index, word in enumerate(vocabulary)}
        self._automaton = ahocorasick.Automaton()
        for passage, source_id in earliest_sources.items():
            key = self._spelled(passage.split())
            self._automaton.add_word(key, (len(key) // 2, source_id))
        self._automaton.make_automaton()

    def covered(self, words: list[bytes], doc_id: int | None) -> np.ndarray:
        """Return a boolean mask of the words covered by a passage from an earlier document."""
        is_covered = np.zeros(len(words), bool)
        if self._codes and doc_id is not None:
            for last_index, (length, source_id) in self._automaton.iter(
                self._spelled(words)
            ):
                if source_id < doc_id:
                    end = last_index // 2 + 1
                    is_covered[end - length : end] = True
        return is_covered

    def _code(self, number: int) -> str:
        second, first = divmod(number, self._FIRST_LETTERS)
        return chr(1 + first) + chr(1 + self._FIRST_LETTERS + second)

    def _spelled(self, words: list[bytes]) -> str:
        return "".join(map(self._codes.get, words, repeat(self._OTHER_WORD)))


def _trim_rows(rows: DataFrame, window_words: int, shard_bits: int) -> DataFrame:
    """Return each ``row`` with its results. Input must be materialized with a unique ``row_id``."""
    shard = pmod(xxhash64("row_id"), lit(1 << shard_bits))
    doc_id = col("row.doc_id").cast("long")
    text = text_bytes("row.text")
    texts = rows.select("row_id", doc_id.alias("doc_id"), text.alias("text")).dropna()
    runs, hot_windows = recurring_runs(texts, window_words, shard_bits)
    passages = _fetch_passages(
        texts, runs.withColumn("shard", shard), "shard", window_words
    )
    if hot_windows is not None:
        hot_passages = _fetch_hot_passages(
            texts, hot_windows.withColumn("shard", shard), window_words
        )
        passages = passages.unionByName(hot_passages)
    return _trim_shards(
        rows.select("row", shard.alias("shard")), materialize(passages).rows
    )


def _trim_with_deduplication(
    rows: DataFrame, trim: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Trim the first row for each id and text, and copy its results to the duplicates.

    Duplicates tie on ``doc_id``, so all their windows would otherwise be recorded individually as
    hot windows.
    """
    key_columns = {
        "doc_id": col("row.doc_id"),
        "digest": sha2(text_bytes("row.text"), 256),
    }
    keys = list(key_columns)
    keyed = rows.withColumns(key_columns)
    groups = keyed.groupBy(*keys).agg(
        F.min("row_id").alias("first_row"), count("*").alias("rows")
    )
    duplicate_keys = Lookup.of(groups.where(col("rows") > 1))
    marked = materialize(duplicate_keys.joined_to(keyed, keys, "left")).rows

    trimmed = materialize(
        trim(marked.where("first_row IS NULL OR row_id = first_row"))
    ).rows
    results = duplicate_keys.joined_to(
        trimmed.withColumns(key_columns).drop("row"), keys, "left_semi"
    )
    duplicates = Lookup.of(results).joined_to(marked.where("row_id > first_row"), keys)
    return trimmed.union(duplicates.select(*trimmed.columns))


def _fetch_passages(
    texts: DataFrame, runs: DataFrame, asker: str, window_words: int
) -> DataFrame:
    """Fetch each run's words from its source row, once per value of the column named by ``asker``."""
    requested_runs = collect_set(
        expr(f"struct({asker} AS asker, start, windows)")
    ).alias("wanted")
    # Window reduction bounds the links per window, so no source is requested by much of the corpus.
    requests = Lookup.of(
        runs.groupBy(col("source_row").alias("row_id")).agg(requested_runs)
    )
    extract = partial(_extract_passages, window_words=window_words)
    passages = map_batches(
        texts.join(requests.hinted, "row_id"), extract, _PASSAGE_SCHEMA
    )
    return passages.withColumnRenamed("asker", asker)


def _fetch_hot_passages(
    texts: DataFrame, hot_windows: DataFrame, window_words: int
) -> DataFrame:
    """Fetch each hot window from an earlier document, as a passage for every shard that lists it.

    Each window is fetched only once, and the shards' automata then find all its occurrences.
    """
    first = F.min(struct("doc_id", "row_id", "position")).alias("first")
    doc_ranges = hot_windows.groupBy("hash").agg(
        first, F.max("doc_id").alias("last_id")
    )
    runs = doc_ranges.where("first.doc_id < last_id").selectExpr(
        "hash", "first.row_id AS source_row", "first.position AS start", "1L AS windows"
    )
    passages = Lookup.of(_fetch_passages(texts, runs, "hash", window_words))
    return passages.joined_to(
        hot_windows.select("hash", "shard").distinct(), ["hash"]
    ).drop("hash")


def _extract_passages(batches: Batches, window_words: int) -> Batches:
    def iter_chunks(sources: pa.RecordBatch) -> Iterator[tuple]:
        for source in sources.to_pylist():
            words = source["text"].split()
            for run in source["wanted"]:
                end = run["start"] + run["windows"]
                for start in range(run["start"], end, PASSAGE_WINDOWS):
                    stop = min(start + PASSAGE_WINDOWS, end) + window_words - 1
                    yield run["asker"], source["doc_id"], b" ".join(words[start:stop])

    for batch in slice_batches(batches):
        yield from to_record_batches(iter_chunks(batch), _PASSAGE_SCHEMA)


def _trim_shards(docs: DataFrame, passages: DataFrame) -> DataFrame:
    schema = StructType([docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def trim_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        source_ids = shard_passages["source_id"].to_pylist()
        automaton = PassageAutomaton(
            zip(shard_passages["passage"].to_pylist(), source_ids, strict=True)
        )
        rows = shard_docs["row"]
        texts = (
            pc.struct_field(rows, "text").cast(pa.binary()).fill_null(b"").to_pylist()
        )
        doc_ids = pc.struct_field(rows, "doc_id").to_pylist()
        results = map(_trim_document, texts, doc_ids, repeat(automaton))
        return pa.table([rows, *zip(*results, strict=True)], schema=arrow_schema)

    return (
        docs.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(trim_shard, schema)
    )


def _trim_document(
    text: bytes, doc_id: int | None, automaton: PassageAutomaton
) -> tuple:
    """Return the trimmed text (None if unchanged), word count, removed count and removed spans."""
    is_covered = automaton.covered(text.split(), doc_id)
    if not is_covered.any():
        return None, len(is_covered), 0, []
    trimmed = b"".join(compress(re.findall(rb"\S+\s*", text), (~is_covered).tolist()))
    bounds = np.flatnonzero(np.diff(is_covered, prepend=False, append=False)).reshape(
        -1, 2
    )
    removed_spans = [(start, end - start) for start, end in bounds.tolist()]
    return trimmed, len(is_covered), int(is_covered.sum()), removed_spans
