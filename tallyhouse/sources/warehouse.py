"""The star-schema warehouse: a table store whose tables have declared schemas.

Large tables are partitioned, with fact tables partitioned by period. An update rewrites only the
affected partitions, and its commit lists them alongside the unchanged ones.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, when

from tallyhouse.operators.frames import dataframe_from_rows, union_all
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.merge import KEPT
from tallyhouse.schemas import (
    AMOUNT_TYPE,
    DIM_COMPANY,
    DIM_YEAR,
    FACT_KEY,
    TTM_YEAR,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.store import TableStore, TableVersion

SMALL_DIMENSION_BYTES = 2 << 20
PARTITION_COLUMN = "part"
# Every write records the maximum of these columns, so assigning new IDs needs no fact table scan.
ID_COLUMNS = ["id", *FACT_KEY]


def is_part(path: str) -> bool:
    return path.rpartition("/")[2].startswith(f"{PARTITION_COLUMN}=")


@dataclass(frozen=True)
class PartitionSelection:
    """The stored ``rows`` of a table's selected partitions, and the paths of all other partitions."""

    rows: DataFrame
    other_paths: Sequence[str] = ()


class Warehouse(TableStore):
    """Typed access to the dimension and fact tables in a warehouse directory.

    The company dimension grows with the data, so Spark picks its join strategy from its actual size.
    """

    def table(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Raise an error if it does not exist."""
        return self.read(table.name, table.ddl)

    def table_or_empty(self, table: Table) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the table has not been written yet."""
        if self.has(table.name):
            return self.table(table)
        return dataframe_from_rows(self.spark, [], table.ddl)

    def audited(self, table: Table) -> DataFrame:
        """Read a table with audit columns: the latest load's action and the source row number."""
        rows = self.read(table.name, f"{table.ddl}, load_action string, row_no bigint")
        version = self.version(table.name)
        latest_write = (version.latest_write or version.paths[-1]).rpartition("/")[2]
        is_rewritten = col("_metadata.file_path").contains(latest_write)
        action = when(is_rewritten, col("load_action")).otherwise(KEPT)
        return rows.withColumn("load_action", action)

    def is_small(self, dimension: Table) -> bool:
        """Return whether a dimension's files are small enough to broadcast it in any session.

        A few periods or labels account for nearly all fact rows, so shuffling by them causes skew.
        """
        paths = self.version(dimension.name).paths if self.has(dimension.name) else []
        return (
            sum(SharedPath(self.spark, path).size() for path in paths)
            <= SMALL_DIMENSION_BYTES
        )

    def companies(self, *columns: str) -> DataFrame:
        return self.table(DIM_COMPANY).select("company_id", *columns)

    def companies_with_sector(self, *columns: str) -> DataFrame:
        return self.companies("sector_name", *columns).filter("sector_name IS NOT NULL")

    def periods(self, *columns: str) -> DataFrame:
        periods = self.table(DIM_YEAR).select("year_id", "fiscal_year", *columns)
        return broadcast(periods) if self.is_small(DIM_YEAR) else periods

    def dated_periods(self, *columns: str) -> DataFrame:
        """Return fiscal-year periods, excluding trailing twelve months (TTM)."""
        return self.periods(*columns).filter(col("fiscal_year") != TTM_YEAR)

    def facts(
        self, columns: Mapping[Table, Sequence[str]], narrow: bool = False
    ) -> DataFrame:
        """Return the given columns for each company and period present in all the given fact tables.

        A join would partition by company and period. A union and aggregation shuffles by company
        alone, and that partitioning is reused by company joins and per-company history queries.
        There are no hot keys, since a company has at most one row per fact table and period.

        With ``narrow``, the tables share amount columns in the union instead of being null-padded.
        Use it only when all amounts are needed, as it prevents Spark from pruning individual ones.
        """
        fact_dfs, aggregates = [], []
        for fact_index, (fact, names) in enumerate(columns.items()):
            fact_bit, select_exprs = 1 << fact_index, []
            for position, name in enumerate(names):
                alias = (
                    f"_amount_{position}"
                    if narrow and fact.columns[name] == AMOUNT_TYPE
                    else name
                )
                select_exprs.append(f"{name} AS {alias}")
                aggregates.append(
                    expr(f"max(IF(_fact = {fact_bit}, {alias}, NULL)) AS {name}")
                )
            fact_dfs.append(
                self.table(fact).selectExpr(
                    f"{fact_bit} AS _fact", *FACT_KEY, *select_exprs
                )
            )
        unioned = union_all(fact_dfs)
        is_complete = expr(f"bit_count(bit_or(_fact)) = {len(columns)} AS _complete")
        aggregated = (
            unioned.repartition("company_id")
            .groupBy(*FACT_KEY)
            .agg(is_complete, *aggregates)
        )
        return aggregated.filter("_complete").drop("_complete")

    def highest_id(
        self, column: str, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> Column:
        """Return the maximum of an ID column across the tables, with a lower bound of 0.

        A table is scanned, through a scalar subquery, only if it has no recorded maximum.
        """
        max_id = lit(0)
        for table in tables:
            if column in table.columns and self.has(table.name):
                metrics = self.version(table.name).observed
                if f"highest_{column}" in metrics:
                    table_max = lit(metrics[f"highest_{column}"]).cast(
                        table.columns[column]
                    )
                else:
                    table_max = self.table(table).agg(F.max(column)).scalar()
                max_id = greatest(max_id, table_max)
        return max_id

    def scratch_copy(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> Self:
        """Create a temporary shallow clone for dry runs, which references the same data files."""
        clone = self.scratch(self.spark)
        clone.commit(
            *(self.version(table.name) for table in tables if self.has(table.name))
        )
        return clone

    def portion(self, table: Table, rows: DataFrame) -> PartitionSelection:
        """Select the partitions for the keys in ``rows``, or the whole table if unpartitioned."""
        if not self.is_in_parts(table):
            return PartitionSelection(self.table_or_empty(table))
        partitions = {
            f"{PARTITION_COLUMN}={row[0]}"
            for row in rows.selectExpr(table.part_by).distinct().collect()
        }
        paths = self.version(table.name).paths
        other_paths = [
            path for path in paths if path.rpartition("/")[2] not in partitions
        ]
        if selected_paths := sorted(set(paths) - set(other_paths)):
            return PartitionSelection(
                self.read_version(TableVersion(table.name, selected_paths, table.ddl)),
                other_paths,
            )
        return PartitionSelection(
            dataframe_from_rows(self.spark, [], table.ddl), other_paths
        )

    def is_in_parts(self, table: Table) -> bool:
        return self.has(table.name) and all(
            map(is_part, self.version(table.name).paths)
        )

    def matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``, which should be checkpointed.

        For a small batch, this scans only the relevant partitions and needs no shuffle.
        """
        keys = Lookup.of(rows.select(*table.key))
        return _filter_by_keys(keys, self.portion(table, keys.rows).rows)

    def stage(self, name: str, rows: DataFrame, /, *args, **kwargs) -> TableVersion:
        """Like ``TableStore.stage``, but also record the maximum of each ID column."""
        max_ids = {
            f"highest_{column}": F.max(column)
            for column in ID_COLUMNS
            if column in rows.columns
        }
        return super().stage(name, rows, *args, **kwargs, **max_ids)

    def stage_portion(
        self,
        table: Table,
        rows: DataFrame,
        replaced: PartitionSelection | None = None,
        is_prepartitioned: bool = False,
        **metrics: Column,
    ) -> TableVersion:
        """Stage a version in which ``rows`` overwrite the ``replaced`` partitions (all by default).

        Set ``is_prepartitioned`` to skip the rebalance if rows are already distributed by partition.
        """
        if not table.part_by:
            return self.stage(table.name, rows, **metrics)
        with_partition = rows.withColumn(PARTITION_COLUMN, expr(table.part_by))
        partitioned = (
            with_partition
            if is_prepartitioned
            else with_partition.hint("rebalance", PARTITION_COLUMN)
        )
        sorted_df = partitioned.sortWithinPartitions(PARTITION_COLUMN, *table.key)
        written = self.stage(
            table.name, sorted_df, partition_by=[PARTITION_COLUMN], **metrics
        )

        (write_dir,) = written.paths
        partition_paths = list(
            filter(is_part, SharedPath(self.spark, write_dir).children())
        )
        staged = replace(
            written,
            paths=partition_paths or [write_dir],
            ddl=table.ddl,
            latest_write=write_dir,
        )
        if not (replaced and replaced.other_paths):
            return staged
        previous = self.version(table.name)
        max_ids = {
            name: max(written.observed[name] or 0, previous.observed[name] or 0)
            for name in written.observed
            if name.startswith("highest_")
        }
        return replace(
            staged,
            paths=[*replaced.other_paths, *partition_paths],
            observed=written.observed | max_ids,
            rows_untouched=previous.row_count - replaced.rows.count(),
        )

    def stage_patch(self, table: Table, changes: DataFrame) -> TableVersion:
        """Stage an upsert of whole rows, rewriting only the affected partitions.

        ``changes`` is read several times and should be checkpointed.
        """
        changes = changes.select(*table.columns)
        if not self.has(table.name):
            return self.stage_portion(table, changes)
        keys = Lookup.of(changes.select(*table.key))
        affected = self.portion(table, keys.rows)
        unchanged = affected.rows.join(keys.hinted, table.key, "left_anti")
        staged = self.stage_portion(table, changes.unionByName(unchanged), affected)
        return replace(staged, adopted=self.version(table.name).adopted)


def _filter_by_keys(keys: Lookup, df: DataFrame) -> DataFrame:
    """Semi-join on ``keys``, pushing down their ranges so a recent batch skips older row groups."""
    key_types = dict(keys.rows.dtypes)
    range_exprs = (
        expr(f"array(string(min({name})), string(max({name})))") for name in key_types
    )
    for name, bounds in zip(
        key_types, keys.rows.agg(*range_exprs).first(), strict=True
    ):
        df = df.filter(
            col(name).between(*(lit(bound).cast(key_types[name]) for bound in bounds))
        )
    return df.join(keys.hinted, list(key_types), "left_semi")
