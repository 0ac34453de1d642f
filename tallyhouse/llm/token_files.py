"""Store a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

File layout (all values are little-endian 64-bit):

1. the encoded words;
2. the block index, three values per entry, as described in ``simple8b``;
3. the document index, one entry per document: id, id validity flag and token count;
4. a footer with the lengths of these three sections and the magic bytes ``TALLYS8B``.

The folder's manifest lists the files in order.
"""

import struct
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tallyhouse.llm import simple8b, task_files
from tallyhouse.llm.tables import text_bytes
from tallyhouse.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    offsets,
    run_starts,
    slice_batches,
)
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from tallyhouse.sources.files import SharedPath

MAGIC = b"TALLYS8B"
DECODE_BATCH_SIZE = 1 << 20

_FOOTER = struct.Struct("<3q8s")
_INDEX_ENTRY_DTYPE = np.dtype(("<i8", 3))


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Tokenize full documents and write them to a new folder, one file per ``doc_id`` range.

    A null or empty text is stored as just the end-of-document token. Rows are not deduplicated:
    rows with the same ``doc_id`` are adjacent and sorted by text hash, and null ids sort last.
    Other columns are ignored. Empty input produces no token files.
    """
    folder = task_files.require_empty_folder(docs.sparkSession, folder)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Salt with the source partition id so that heavily duplicated rows do not skew one file.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    sorted_texts = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
    write_partition = partial(_write_file, vocabulary=vocabulary, folder=folder)
    files = map_batches(
        sorted_texts,
        write_partition,
        "part long, file string, documents long, tokens long",
    )
    task_files.commit_manifest(files, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary value of packed
    little-endian unsigned 32-bit integers.
    """
    folder = str(SharedPath(spark, folder))
    manifest = spark.read.parquet(f"{folder}/{task_files.MANIFEST}")
    start_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    files = task_files.repartition_by_file(
        manifest.select("file", start_offset.alias("start"))
    )
    read_partition = partial(_read_files, folder=folder)
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader over an open token file, for use in training data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        word_count, block_entry_count, doc_count, _ = _FOOTER.unpack(footer)
        index_bytes = (block_entry_count + doc_count) * _INDEX_ENTRY_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, word_count * simple8b.WORD_DTYPE.itemsize),
            _INDEX_ENTRY_DTYPE,
        )
        self._block_offsets = index[:block_entry_count]
        doc_ids, has_id, lengths = index[block_entry_count:].T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.doc_bounds = offsets(lengths)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the overlapping blocks."""
        token_offsets = self._block_offsets[:, 1]
        first, last = np.searchsorted(token_offsets, [start + 1, stop])
        block_offsets = self._block_offsets[first - 1 : last + 1]
        byte_start, byte_end = block_offsets[[0, -1], 0] * simple8b.WORD_DTYPE.itemsize
        words = np.frombuffer(
            self._file.read_at(byte_end - byte_start, byte_start), simple8b.WORD_DTYPE
        )
        decoded = simple8b.decode(words, block_offsets).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return decoded[start - block_offsets[0, 1] : stop - block_offsets[0, 1]]


def _write_file(batches: Batches, vocabulary: Vocabulary, folder: str) -> Batches:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    file_name = task_files.attempt_file_name(".s8b")
    block_offsets = [np.zeros(1, _INDEX_ENTRY_DTYPE)]
    doc_index = []
    with task_files.creating(folder, file_name) as out:
        for batch in chain([first_slice], slices):
            ids, lengths = vocabulary.encode(batch["text"])
            words, batch_offsets = simple8b.encode(ids)
            out.write(words)
            block_offsets.append(batch_offsets[1:] + block_offsets[-1][-1])
            doc_ids = batch["doc_id"]
            doc_index.append(
                np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), lengths])
            )

        block_offsets, doc_index = np.concatenate(block_offsets), np.concatenate(
            doc_index
        )
        word_count, token_count, _ = block_offsets[-1]
        out.write(
            np.concatenate([block_offsets, doc_index])
            .astype(_INDEX_ENTRY_DTYPE.base)
            .tobytes()
        )
        out.write(_FOOTER.pack(word_count, len(block_offsets), len(doc_index), MAGIC))

    partition_id = TaskContext.get().partitionId()
    manifest_entry = {
        "part": partition_id,
        "file": file_name,
        "documents": len(doc_index),
        "tokens": token_count,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_files(batches: Batches, folder: str) -> Batches:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_input_file(f"{folder}/{manifest_entry['file']}") as file:
            token_file = TokenFile(file)
            batch_starts = run_starts(token_file.doc_bounds[:-1] // DECODE_BATCH_SIZE)
            for start, end in pairwise([*batch_starts, len(token_file.doc_ids)]):
                bounds = token_file.doc_bounds[start : end + 1]
                columns = {
                    "doc_id": token_file.doc_ids[start:end],
                    "start": manifest_entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
                yield pa.record_batch(columns)
