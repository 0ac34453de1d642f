"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is materialized as Parquet and read back by the next, so losing an executor recomputes
at most part of one stage. The command persists these tables in OUTPUT_DIR and, on restart, resumes
from the first stage that is missing there.

All stages except the last preserve their input columns. Null, empty and duplicate rows are handled
as documented by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when
from pyspark.sql.types import NumericType

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import pack_for_training
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import (
    nest_rows,
    read_table,
    materialize,
    shuffles_released,
    unnest_rows,
)
from tallyhouse.session import build_session
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.store import TableStore, TableVersion


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    If there is a numeric ``n_chars`` column, it is recomputed for rows whose text changes.
    """
    nested_df = nest_rows(docs, doc_id=col("doc_id"), text=col("text"))
    input_df = nested_df.withColumn("row", col("row").withField("text", lit("")))
    deduped_df = remove_repeated_passages(input_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    length_type = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    if not isinstance(length_type, NumericType):
        return unnest_rows(deduped_df, "text")
    new_length = length("text").try_cast(length_type)
    n_chars = when(col("n_removed") > 0, new_length).otherwise(col("row.n_chars"))
    return unnest_rows(deduped_df.withColumn("n_chars", n_chars), "text", "n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def run_resumably(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[TableVersion]:
    """Commit each stage's table to the output directory, skipping stages already committed.

    Returns the paths and row count of each table. An output directory initialized from a different
    data directory is rejected, and the input data must not change between runs.
    """
    store = TableStore(spark, output_dir)
    source = str(SharedPath(spark, data_dir))
    if (recorded_source := store.notes.get("data_dir", source)) != source:
        raise ValueError(
            f"{store.folder} holds stages of {recorded_source}, not of {source}"
        )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in store.committed_names():
            stage_df = stage(spark, docs, data_dir)
            with shuffles_released(spark):
                store.commit(store.stage(name, stage_df), notes={"data_dir": source})
        docs = spark.read.parquet(*store.version(name).paths)
    return [store.version(name) for name, _ in STAGES]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run_resumably.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a folder for the tables of all stages")
    arguments = parser.parse_args()
    for table in run_resumably(
        build_session(), arguments.data_dir, arguments.output_dir
    ):
        print(table.name, table.row_count, *table.paths, sep="\t")
