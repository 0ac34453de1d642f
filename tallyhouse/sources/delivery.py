"""Read a delivery: a nightly batch of raw company and financial statement data, as strings."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import dataframe_from_rows, union_all
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.schemas import RAW_STATEMENTS, RawTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import RECORD_ORDER, read_csv
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)


class Delivery:
    """Reader for the raw tables in a delivery directory.

    A table such as ``raw_cash_flow`` is read from ``cashflow.csv`` (a file, or a directory of
    files with the same header), falling back to a Parquet table named ``raw_cash_flow``.
    Missing tables are treated as empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = SharedPath(spark, folder)
        self._tables: dict[RawTable, DataFrame] = {}
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no delivery at {self._folder}")
        self._archive = TableStore(spark, folder)

    def has(self, table: RawTable) -> bool:
        return self._csv(table).exists() or self._archive.has(table.name)

    def read(self, table: RawTable) -> DataFrame:
        """Read ``row_no`` and the declared columns. Missing ones are "0" if required, else null."""
        missing_cols = self.absent_cells(table)
        defaults = {
            name: lit("0" if name in table.required else None) for name in missing_cols
        }
        string_defaults = {
            name: value.cast("string") for name, value in defaults.items()
        }
        return (
            self._sent(table)
            .withColumns(string_defaults)
            .select("row_no", *table.cells)
        )

    def absent_cells(self, table: RawTable) -> list[str]:
        """Return the declared columns that are missing from the source data."""
        source_cols = self._sent(table).columns
        return [name for name in table.cells if name not in source_cols]

    def open_all(self, tables: Iterable[RawTable]) -> None:
        """Preload several tables concurrently for later reads."""
        run_concurrently(self.spark, [partial(self._sent, table) for table in tables])

    def statements(self) -> DataFrame:
        """Union the key columns of the three statement tables, tagged with ``source_table``."""
        self.open_all(RAW_STATEMENTS)
        return union_all(
            self.read(table).select(
                lit(table.name).alias("source_table"), "row_no", *table.labels
            )
            for table in RAW_STATEMENTS
        )

    def _csv(self, table: RawTable) -> SharedPath:
        return self._folder / f"{table.file_stem}.csv"

    def _sent(self, table: RawTable) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._open(table)
            for name in sorted(set(table.required) - set(self._tables[table].columns)):
                log.warning("%s lacks the required column %s", table.file_stem, name)
        return self._tables[table]

    def _open(self, table: RawTable) -> DataFrame:
        if self._csv(table).exists():
            return read_raw_csv(self.spark, str(self._csv(table)), table)
        if self._archive.has(table.name):
            return self._archive.read(table.name)
        log.warning("%s is absent and counts as empty", self._csv(table))
        return dataframe_from_rows(self.spark, [], table.ddl)


def read_raw_csv(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    """Read the raw table's declared columns that are present in the CSV, resolving header aliases.

    Rows are numbered by file name and position unless the files already include ``row_no``.
    The result is checkpointed so that the files are parsed only once.
    """
    records = read_csv(spark, path)
    headers = [
        "_".join(name.lower().replace(".", "").split()) for name in records.headings
    ]
    matches_by_col = {
        name: [h for h in table.headings(name) if h in headers] for name in table.cells
    }
    select_exprs = [
        f"_{headers.index(matches[0])} AS {name}"
        for name, matches in matches_by_col.items()
        if matches
    ]
    if "row_no" in headers:
        row_no_expr = f"bigint(_{headers.index('row_no')}) AS row_no"
        return checkpoint(records.rows.selectExpr(row_no_expr, *select_exprs)).rows
    selected_df = records.rows.selectExpr(*RECORD_ORDER, *select_exprs)
    return with_row_numbers(selected_df, RECORD_ORDER, "row_no").drop(*RECORD_ORDER)
