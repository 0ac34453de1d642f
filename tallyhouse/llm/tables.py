"""Helpers to read corpus tables, materialize intermediate results and preserve input columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.operators.checkpoints import Checkpoint, observe
from tallyhouse.operators.frames import named
from tallyhouse.session import create_scratch_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, /, **metrics: Column) -> Checkpoint:
    """Compute a DataFrame once and write it to shared storage, where it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are released as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    observed_df, observation = observe(df, metrics)
    with shuffles_released(spark):
        observed_df.write.parquet(path, compression="zstd")
    metric_values = observation.get
    table = spark.read.schema(df.schema).parquet(path)
    return Checkpoint(table, metric_values.pop("row_count"), metric_values)


def nest_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns without name collisions."""
    return df.select(struct("*").alias("row"), *named(columns))


def unnest_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in result_columns}).values())


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
