"""Reports that show how a delivery's raw cells are parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.cells import amount, currency_amount
from tallyhouse.functions.periods import (
    fiscal_year,
    period_label,
    period_name,
    trailing_year,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import RAW_STATEMENTS, TTM, RawTable
from tallyhouse.sources.delivery import Delivery


def unpivot_raw_cells(
    delivery: Delivery, raw: RawTable, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell: ``source_table``, ``row_no``, ``column_name`` and ``cell``."""
    source_df = delivery.read(raw).withColumn("source_table", lit(raw.name))
    return source_df.unpivot(
        ["source_table", "row_no"], list(columns), "column_name", "cell"
    )


def parse_amount_cells(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Parse every statement amount cell with both the strict and the currency parser.

    The strict ``amount`` is null for anything but a plain accounting number. The lenient
    ``currency_amount`` also accepts a rupee sign and defaults to 0 for unparseable values.
    """
    delivery = Delivery(spark, delivery_dir)
    cells_df = union_all(
        unpivot_raw_cells(delivery, raw, list(raw.amounts)) for raw in RAW_STATEMENTS
    )
    parsed_cols = {"amount": amount("cell"), "currency_amount": currency_amount("cell")}
    return cells_df.withColumns(parsed_cols).drop("cell")


def parse_period_labels(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return each distinct period label with its normalized name and both parsed years.

    Where ``fiscal_year`` and ``trailing_year`` differ, the nightly load and a full reload assign
    the label to different years.
    """
    label_counts_df = (
        Delivery(spark, delivery_dir)
        .statements()
        .filter("year IS NOT NULL")
        .groupBy(col("year").alias("raw_label"))
        .agg(count("*").alias("row_count"))
    )
    return label_counts_df.withColumn(
        "period_name", period_name("raw_label")
    ).withColumns(
        {
            "fiscal_year": fiscal_year("period_name"),
            "trailing_year": trailing_year(period_label("raw_label")),
            "is_ttm": col("period_name").eqNullSafe(TTM),
        }
    )
