"""Lookup joins: a broadcast join if the table's measured size is small, otherwise a salted join."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import join_null_safe
from tallyhouse.operators.sizing import rows_per_task

BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with unique keys, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        checkpointed = checkpoint(rows, size=F.sum(octet_length(to_json(struct("*")))))
        return cls(
            checkpointed.rows, (checkpointed.observed["size"] or 0) <= BROADCAST_BYTES
        )

    @property
    def hinted(self) -> DataFrame:
        """The table with a join hint, sufficient when the other side has no skewed keys."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def joined_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup to possibly skewed ``rows`` using null-safe equality.

        If the lookup is too large to broadcast, the rows are first counted per key. Each skewed
        key is then salted in proportion to its row count, and its lookup row is replicated for
        each salt value.
        """
        if self.is_small:
            return join_null_safe(rows, self.hinted, on, how)

        key_counts = checkpoint(rows.groupBy(*on).count(), total=F.sum("count"))
        max_rows = rows_per_task(rows.sparkSession, key_counts.observed["total"] or 0)
        salt_counts = key_counts.rows.select(
            *on, ceil(col("count") / max_rows).alias("_salts")
        )
        # Each skewed key exceeds the per-task limit, so there are fewer than sizing.MAX_TASKS.
        skewed_keys = broadcast(salt_counts.filter("_salts > 1"))

        num_salts = coalesce("_salts", lit(1))
        # The partition id can split exact duplicates, unlike a hash, and is stable across task
        # retries, unlike a random number.
        row_salt = spark_partition_id() % num_salts
        lookup_salts = explode(sequence(lit(0), num_salts - 1))
        salted_df, replicated_df = (
            join_null_safe(df, skewed_keys, on, "left")
            .withColumn("_join_salt", salt)
            .drop("_salts")
            for df, salt in [(rows, row_salt), (self.rows, lookup_salts)]
        )
        joined_df = join_null_safe(
            salted_df, replicated_df.hint("merge"), [*on, "_join_salt"], how
        )
        return joined_df.drop("_join_salt")
