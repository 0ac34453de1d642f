"""File-based streaming sources."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.store import CSV_OPTIONS

MAX_POLLING_REPORTS = 100


@dataclass(frozen=True)
class BatchResult:
    """Row counts for a micro-batch: stored rows changed and input rows that could not be mapped."""

    rows_changed: int
    rows_unmapped: int = 0


@dataclass(frozen=True)
class Feed:
    """A streaming file source (a directory or glob) and its checkpoint location.

    Each job that consumes a feed needs its own ``progress_dir`` on shared storage. A run processes
    all available files, in batches of ``files_per_batch``, and then stops. With ``poll_seconds``
    it instead polls for new files at that interval until it is stopped.

    Spark tracks each file name for ``max_file_age`` and ignores files that are older than that on
    arrival. Reduce it for a long-running feed whose files cannot arrive that late.
    """

    path: str
    progress_dir: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    poll_seconds: int | None = None
    max_file_age: str = "36500d"

    def stream(self, spark: SparkSession, ddl: str) -> DataFrame:
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": self.max_file_age,
        }
        if self.file_format == "csv":
            options |= {**CSV_OPTIONS, "enforceSchema": False}
        return spark.readStream.load(self.path, self.file_format, ddl, **options)

    def drain(
        self, df: DataFrame, on_batch: Callable[[DataFrame], BatchResult]
    ) -> list[BatchResult]:
        """Call ``on_batch`` for each new micro-batch and return the results.

        The callback must be idempotent, since a batch may be replayed after a restart. A polling
        feed runs indefinitely, so only its most recent results are retained.
        """
        results = deque(
            maxlen=None if self.poll_seconds is None else MAX_POLLING_REPORTS
        )
        writer = df.writeStream.foreachBatch(
            lambda batch, _: results.append(on_batch(batch))
        )
        self._follow(writer)
        return list(results)

    def append(self, df: DataFrame, table_path: str) -> None:
        """Append each new batch to a Parquet table exactly once, using Spark's file sink."""
        self._follow(df.writeStream.format("parquet").option("path", table_path))

    def _follow(self, writer: DataStreamWriter) -> None:
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        writer.start(checkpointLocation=self.progress_dir).awaitTermination()


def create_replay_feed(data_dir: str, table_name: str, scratch_dir: str) -> Feed:
    """Create a feed that replays an archived table.

    The braces turn the path into a glob, which can match either a file or a directory.
    """
    return Feed(f"{data_dir}/{{{table_name}.parquet}}", f"{scratch_dir}/_progress")
