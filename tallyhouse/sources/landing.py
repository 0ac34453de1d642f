"""Read landing text files into a table of numbered lines, the input to every extract job."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.lookups import Lookup
from tallyhouse.sources.files import SharedPath

LINES_DDL = "file_path string, line_no bigint, line_text string"


def file_name() -> Column:
    """Return the base name of ``file_path``."""
    return substring_index("file_path", "/", -1)


def read_lines(
    spark: SparkSession,
    landing_path: str,
    suffix: str = "",
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line_text`` from landing files ending in ``suffix``.

    ``landing_path`` is a text file, a directory tree of text files, or a ``.parquet`` archive of
    already numbered lines. A file that cannot be fully read raises an error or, with
    ``skip_unreadable``, is skipped entirely.
    """
    if is_archive(landing_path):
        archive = spark.read.schema(LINES_DDL).parquet(str(landing_path))
        return archive.filter(col("file_path").endswith(suffix))
    if skip_unreadable:
        return _read_intact_files(spark, landing_path, suffix)
    return read_text_files(spark, landing_path, pathGlobFilter=f"*{suffix}")


def read_named_files(spark: SparkSession, landing_path: str, name: str) -> DataFrame:
    """Like ``read_lines``, but read only files whose name matches ``name`` exactly."""
    return read_lines(spark, landing_path, name).filter(file_name() == name)


def get_landing_archive_path(data_dir: str) -> str:
    """Return the path of the landing file archive in a data directory."""
    return f"{data_dir}/landing_lines.parquet"


def is_archive(landing_path: str) -> bool:
    return str(landing_path).endswith(".parquet")


def with_header_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, true on the first line of each file."""
    first_lines = lines.groupBy("file_path").agg(F.min("line_no").alias("_first_line"))
    joined = Lookup.of(first_lines).joined_to(lines, ["file_path"])
    return joined.withColumn("is_header", expr("line_no = _first_line")).drop(
        "_first_line"
    )


def scan_files(
    spark: SparkSession, path: str, file_format: str, **options: object
) -> DataFrame:
    """Read a file or directory tree, adding each row's ``file_path`` relative to the directory."""
    root = SharedPath(spark, path)
    base_dir = str(root).rpartition("/")[0] if root.is_file() else str(root)
    full_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    df = spark.read.load(str(root), file_format, recursiveFileLookup=True, **options)
    return df.withColumn("file_path", substr(full_path, lit(len(base_dir) + 2)))


def list_files(spark: SparkSession, path: str, *suffixes: str) -> DataFrame:
    """List ``file_path`` and ``length`` of files matching any suffix, without opening them."""
    files = scan_files(
        spark, path, "binaryFile", pathGlobFilter=f"*{{{','.join(suffixes)}}}"
    )
    return files.select("file_path", "length")


def read_text_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read text files as numbered lines. Large files are read in parallel splits."""
    text = scan_files(spark, path, "text", **options)
    return _with_line_numbers(
        _with_split_positions(text.withColumnRenamed("value", "line_text"))
    )


def _read_intact_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read numbered lines, skipping files that cannot be fully read.

    Spark keeps rows read before an error, so the bytes read are compared with the listed file size.
    The line separator is fixed to LF because auto-detection would hide each line ending's length.
    """
    options = {
        "pathGlobFilter": f"*{suffix}",
        "lineSep": "\n",
        "ignoreCorruptFiles": True,
    }
    explode_lines = posexplode(F.split(regexp_replace("value", r"\r\z", ""), "\r"))
    size = octet_length("value") + 1
    text = scan_files(spark, path, "text", **options).withColumn("size", size)
    exploded = text.select(
        "file_path", "_metadata", "size", explode_lines.alias("cut_no", "line_text")
    )
    lines = _with_split_positions(exploded, expr("IF(cut_no = 0, size, 0) AS size"))

    bytes_read = lines.groupBy("file_path").agg(F.sum("size").alias("size"))
    file_sizes = bytes_read.join(list_files(spark, path, suffix), "file_path")
    # Allow for a missing trailing LF and for a three-byte BOM, which the reader strips.
    intact = file_sizes.filter("length - size IN (-1, 0, 2, 3)").select("file_path")
    return _with_line_numbers(
        Lookup.of(intact).joined_to(lines, ["file_path"], "left_semi")
    )


def _with_split_positions(text: DataFrame, *extra_columns: Column) -> DataFrame:
    split = col("_metadata.file_block_start").alias("split")
    row_id = monotonically_increasing_id().alias("place")
    return checkpoint(
        text.select("file_path", split, row_id, "line_text", *extra_columns)
    ).rows


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines, offsetting each split by the line count of the preceding splits."""
    splits = lines.groupBy("file_path", "split").agg(
        count("*").alias("line_count"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = splits.withColumn("shift", last_line_no - col("last_place"))
    return lines.join(Lookup.of(offsets).hinted, ["file_path", "split"]).selectExpr(
        "file_path", "place + shift AS line_no", "line_text"
    )
