"""Read and write WARC archives (ISO 28500) in chunks, so that no record has to fit in memory.

A record consists of the rows that share a ``record_id``, numbered from 0 by ``chunk_no``, with
``is_last`` set on the final chunk. The first chunk's ``head`` holds the raw WARC and HTTP headers.
Concatenating ``data`` across chunks gives the payload. Reads and writes are streamed, keeping
digest and compressor state between chunks.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tallyhouse.llm import task_files
from tallyhouse.llm.tasks import Batches, map_batches, to_record_batches, slice_batches
from tallyhouse.sources.files import SharedPath

CHUNK_BYTES = 64 << 10
GZIP_LEVEL = 3
MAX_HEADER_BYTES = 1 << 20

_RECORD_END = b"\r\n\r\n"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "head": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's archives as one row per chunk.

    Uses the manifest if present, and otherwise searches recursively for ``.warc[.gz]`` files.
    Each chunk includes its ``archive``, the WARC ``headers`` with lowercase keys, and the
    cumulative ``payload_bytes`` and base32 SHA-1 ``payload_digest``. A record with no payload has
    one empty chunk. A corrupt or truncated archive fails the job with an error naming the file.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs a byte")
    root = SharedPath(spark, folder)
    if (manifest := root / task_files.MANIFEST).exists():
        files = spark.read.parquet(str(manifest)).select(
            concat(lit(f"{root}/"), "file")
        )
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
        files = spark.read.load(str(root), "binaryFile", **options).select("path")
    read_partition = partial(_read_archives, chunk_bytes=chunk_bytes)
    return map_batches(
        task_files.repartition_by_file(files.toDF("archive")),
        read_partition,
        _CHUNK_SCHEMA,
    )


def write_chunks(chunks: DataFrame, folder: str) -> None:
    """Write each partition as one archive in a new folder, with one gzip member per record.

    A record's chunks must be contiguous and in order, as they are when first read or created.
    After a shuffle, call ``regroup_by_record`` first. A missing chunk fails the job.
    """
    folder = task_files.require_empty_folder(chunks.sparkSession, folder)
    projected = chunks.select("record_id", "chunk_no", "is_last", "head", "data")
    files = map_batches(
        projected, partial(_write_archive, folder=folder), "file string, records long"
    )
    task_files.commit_manifest(files, folder)


def regroup_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort so that each record's chunks are contiguous and in order."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def _write_archive(batches: Batches, folder: str) -> Batches:
    chunks = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "data")
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = task_files.attempt_file_name(".warc.gz")
    record_count = 0
    with task_files.creating(folder, file_name) as out:
        # _write_record consumes the rest of each record, so this loop only sees its first chunk.
        for head_chunk in chain([first_chunk], chunks):
            _write_record(head_chunk["record_id"], chain([head_chunk], chunks), out)
            record_count += 1
    yield pa.record_batch({"file": [file_name], "records": [record_count]})


def _write_record(record_id: str, chunks: Iterable[dict], out: pa.NativeFile) -> None:
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
    for chunk_no, chunk in enumerate(chunks):
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, chunk_no):
            break
        out.write(compressor.compress((chunk["head"] or b"") + chunk["data"]))
        if chunk["is_last"]:
            out.write(compressor.compress(_RECORD_END) + compressor.flush())
            return
    raise ValueError(f"The chunks of {record_id} are incomplete or out of order")


def _read_archives(batches: Batches, chunk_bytes: int) -> Batches:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        with task_files.open_input_file(archive) as file:
            stream = io.BufferedReader(file, task_files.BUFFER_BYTES)
            if archive.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            chunks = ((archive, *chunk) for chunk in _iter_chunks(stream, chunk_bytes))
            try:
                yield from to_record_batches(chunks, _CHUNK_SCHEMA)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{archive} is damaged: {error}") from error


def _iter_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while version_line := stream.readline(MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        head = version_line + _read_until_blank_line(stream, MAX_HEADER_BYTES)
        headers = _parse_headers(head)
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            http_head = _read_until_blank_line(stream, min(remaining, MAX_HEADER_BYTES))
            head = head + http_head
            remaining = remaining - len(http_head)

        digest = hashlib.sha1(usedforsecurity=False)
        payload_size = remaining
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise EOFError("it ends inside a record")
            digest.update(data)
            remaining -= len(data)
            chunk = chunk_no, remaining == 0, None if chunk_no else head, data
            running_stats = (
                payload_size - remaining,
                base64.b32encode(digest.digest()).decode(),
            )
            yield headers["warc-record-id"], headers, *chunk, *running_stats
            if not remaining:
                break


def _read_until_blank_line(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping after ``max_bytes`` bytes."""
    buffer = bytearray()
    while line := stream.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining repeated fields with commas."""
    text = head.decode(errors="replace").replace("\r\n", "\n")
    version, *lines = (
        text.replace("\n ", " ").replace("\n\t", " ").rstrip("\n").split("\n")
    )
    headers = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    is_complete = (
        version.startswith("WARC/")
        and text.endswith("\n\n")
        and "warc-record-id" in headers
    )
    if not is_complete or not headers.get("content-length", "").isdecimal():
        raise ValueError(f"no valid record starts at {head[:80]!r}")
    return headers
