"""A directory of named tables with atomic commits.

Overwriting a directory in place loses the table if the job fails midway. Instead, every write goes
to a new subdirectory, and a numbered manifest in ``_commits`` records each table's current paths.
Nothing is deleted: earlier versions stay readable for queries that are still running.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.operators.checkpoints import observe
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.files import SharedPath

COMMITS_DIR = "_commits"
# Later commits are sharded into subdirectories of this size, so opening a store never lists them all.
COMMITS_PER_FOLDER = 1000
# Spreadsheet-style CSV: doubled quotes, line breaks in quoted fields and preserved whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, "lineSep": "\n"},
    "text": {"lineSep": "\n"},
}
# A non-empty null marker lets Spark distinguish a quoted empty string from a missing value.
READ_OPTIONS = WRITE_OPTIONS | {"csv": {**WRITE_OPTIONS["csv"], "nullValue": "\0"}}


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after this one opened the store. It is safe to retry the job."""


@dataclass(frozen=True)
class TableVersion:
    """The location of a table snapshot and the metrics observed while writing it.

    An ``adopted`` table contains rows written by an external system and may lack derived columns.
    If ``paths`` lists partitions from several writes, ``latest_write`` is the last one's directory.
    """

    name: str
    paths: Sequence[str]
    ddl: str | None = None
    file_format: str = "parquet"
    observed: Mapping[str, Any] = field(default_factory=dict)
    adopted: bool = False
    latest_write: str | None = None
    rows_untouched: int = 0

    @property
    def rows_written(self) -> int:
        return self.observed["row_count"]

    @property
    def row_count(self) -> int:
        return self.rows_written + self.rows_untouched


class TableStore:
    """A snapshot of a directory's tables taken when it was opened, plus this instance's commits.

    A plain ``<name>.parquet`` in the directory is treated as a table until a commit supersedes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = SharedPath(spark, folder)
        self.folder = str(self._root)
        self._commit_number = 0
        self._versions: dict[str, TableVersion] = {}
        self.notes: dict[str, Any] = {}
        if latest := self._latest_commit():
            manifest = json.loads(latest.read_text())
            self._commit_number = manifest["number"]
            self.notes = manifest["notes"]
            for entry in manifest["tables"]:
                paths = [
                    p if ":" in p else f"{self.folder}/{p}" for p in entry["paths"]
                ]
                self._versions[entry["name"]] = TableVersion(
                    **{**entry, "paths": paths}
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def reopened(self) -> Self:
        """Return a new store for the same directory at its latest commit."""
        return type(self)(self.spark, self.folder)

    def committed_names(self) -> list[str]:
        return sorted(self._versions)

    def has(self, name: str) -> bool:
        return name in self._versions or (self._root / f"{name}.parquet").exists()

    def version(self, name: str) -> TableVersion:
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.folder}")
        fallback = TableVersion(name, [f"{self.folder}/{name}.parquet"], adopted=True)
        return self._versions.get(name, fallback)

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read a table's current version, using ``ddl`` or else the schema it was written with."""
        return self.read_version(self.version(name), ddl)

    def read_version(self, version: TableVersion, ddl: str | None = None) -> DataFrame:
        options = READ_OPTIONS[version.file_format]
        schema = ddl or version.ddl
        return self.spark.read.load(
            list(version.paths), version.file_format, schema, **options
        )

    def stage(
        self,
        name: str,
        rows: DataFrame,
        /,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> TableVersion:
        """Write a new table version, which is invisible to readers until it is committed."""
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        observed_df, observation = observe(rows, metrics)
        options = WRITE_OPTIONS[file_format]
        observed_df.write.save(
            path, file_format, partitionBy=list(partition_by) or None, **options
        )
        ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        return TableVersion(name, [path], ddl, file_format, observation.get)

    def commit(
        self, *staged: TableVersion, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged tables, along with lightweight metadata such as run progress."""
        versions = self._versions | {version.name: version for version in staged}
        all_notes = self.notes | dict(notes or {})
        tables = [
            asdict(
                replace(
                    v, paths=[path.removeprefix(f"{self.folder}/") for path in v.paths]
                )
            )
            for v in versions.values()
        ]
        number = self._commit_number + 1
        manifest = json.dumps(
            {"number": number, "tables": tables, "notes": all_notes}, indent=1
        )
        try:
            self._commit_file(number).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.folder} changed while this job ran"
            ) from error
        self._commit_number, self._versions, self.notes = number, versions, all_notes

    def write(
        self,
        name: str,
        rows: DataFrame,
        /,
        file_format: str = "parquet",
        **metrics: Column,
    ) -> TableVersion:
        """Overwrite a table by staging and committing a new version."""
        version = self.stage(name, rows, file_format, **metrics)
        self.commit(version)
        return version

    def _commit_file(self, number: int) -> SharedPath:
        shard_start = number - number % COMMITS_PER_FOLDER
        folder = (
            f"{COMMITS_DIR}/later/{shard_start:012d}" if shard_start else COMMITS_DIR
        )
        return self._root / f"{folder}/{number:012d}.json"

    def _latest_commit(self) -> SharedPath | None:
        """Find the latest commit file.

        The newest directory has none if its first commit was interrupted, so fall back to older ones.
        """
        commits_dir = self._root / COMMITS_DIR
        newest_first = [*reversed((commits_dir / "later").children()), str(commits_dir)]
        candidates = (
            SharedPath(self.spark, folder).last_match("*.json")
            for folder in newest_first
        )
        return next(filter(None, candidates), None)
