"""Helpers to ship Python code to executors and process Arrow batches in bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import tallyhouse
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.files import SharedPath

type Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
BATCH_ROWS = 256
SHIPPED_ARCHIVE = "tallyhouse-tasks.zip"

# Spark rejects a second file of the same name, which concurrent threads might otherwise add.
_SHIP_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: pa.Schema | str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package, so ``batch_fn`` can use it on executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        batch_fn, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already distributed as an archive."""
    sc = spark.sparkContext
    is_unpacked = Path(tallyhouse.__file__).is_file()
    with _SHIP_LOCK:
        if is_unpacked and not any(
            name.endswith(SHIPPED_ARCHIVE) for name in sc.listFiles
        ):
            archive = SharedPath(spark, create_scratch_dir(spark)) / SHIPPED_ARCHIVE
            archive.create_bytes(_zip_package())
            sc.addPyFile(str(archive))


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices of at most ``SLICE_BYTES`` of ``column``, plus one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = run_starts(offsets(sizes)[:-1] // SLICE_BYTES)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def to_record_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Batches:
    """Stream rows of Python values as small record batches."""
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. The key arrays must have equal lengths."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the values between each pair of consecutive bounds."""
    byte_bounds = pa.array(bounds * values.itemsize).cast(pa.int32())
    buffers = [None, byte_bounds.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@cache
def _zip_package() -> bytes:
    root = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.write(module, module.relative_to(root.parent))
    return buffer.getvalue()
