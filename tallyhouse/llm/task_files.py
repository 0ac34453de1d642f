"""Stream binary files between Spark tasks and shared storage.

Each task attempt writes to a unique file name and reports it as a row. Spark commits the rows of
one attempt per task as the directory's manifest, so failed or retried tasks cannot drop or
duplicate a file. The directory must be on storage that Arrow supports: a mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath

MANIFEST = "manifest.parquet"
BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the output directory's full URI, raising ``FileExistsError`` if it is not empty."""
    path = SharedPath(spark, folder)
    if path.children():
        raise FileExistsError(f"{path} is not empty")
    return str(path)


def commit_manifest(files: DataFrame, folder: str) -> None:
    """Run the file-writing tasks and commit the rows they report as the manifest."""
    files.write.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def attempt_file_name(suffix: str) -> str:
    context = TaskContext.get()
    return f"part-{context.partitionId():06d}-{context.taskAttemptId()}{suffix}"


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and rename the file to ``name`` on success."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{name}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as out:
        yield out
    file_system.move(temp_path, f"{path}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )
