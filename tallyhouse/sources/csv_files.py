"""Read CSV files that have a header and may contain multiline quoted fields.

Spark's multiline reader uses one task per file, and an unclosed quote silently consumes the rows
after it. This module instead reads files of any size as lines, in parallel splits. If a field
spans lines, block-wise prefix scans find each record's lines, which are validated and concatenated.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    from_csv,
    input_file_block_start,
    input_file_name,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.functions.csv_text import (
    has_unquoted_line_break,
    closes_badly,
    ends_inside_quotes,
)
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import collect_ordered_list
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.scans import with_preceding_max, with_preceding_sum
from tallyhouse.operators.sizing import small_group_rows
from tallyhouse.sources.files import SharedPath, uri_to_path
from tallyhouse.sources.landing import read_text_files, with_header_flag
from tallyhouse.sources.store import CSV_OPTIONS

RECORD_ORDER = ["file_path", "place"]


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be split into records without data loss."""


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV: header names, and rows of ``RECORD_ORDER`` plus strings ``_0``, ``_1``, etc."""

    headings: list[str]
    rows: DataFrame


def read_csv(spark: SparkSession, path: str) -> CsvRecords:
    """Read a CSV file or a directory of CSV files with LF, CRLF or CR line endings.

    An unclosed quote raises ``MalformedCsvError``. Reading the rows fails if the headers differ.
    """
    file_count = spark.read.load(path, "binaryFile").count()
    open_quote_df = spark.read.text(path).filter(ends_inside_quotes(col("value")))
    multiline_sample = open_quote_df.select("_metadata.file_path").first()
    # Skip Spark's header validation for a single file, as it would also reject an unnamed column.
    options = CSV_OPTIONS | {
        "enforceSchema": file_count == 1,
        "multiLine": bool(multiline_sample),
    }
    parsed_df = spark.read.csv(path, **options)
    headers = parsed_df.columns
    col_names = [f"_{index}" for index in range(len(headers))]
    if not multiline_sample:
        position = struct(input_file_block_start(), monotonically_increasing_id())
        metadata_cols = {"file_path": input_file_name(), "place": position}
        return CsvRecords(
            headers, parsed_df.toDF(*col_names).withColumns(metadata_cols)
        )

    line_sep = _detect_line_separator(
        SharedPath(spark, uri_to_path(multiline_sample.file_path))
    )
    lines_df = read_text_files(spark, path, lineSep=line_sep)
    stripped_df = lines_df.withColumn(
        "line_text", regexp_replace("line_text", r"\r\z", "")
    )
    return CsvRecords(
        headers,
        _parse_records(_join_multiline_records(stripped_df), headers, col_names),
    )


def _detect_line_separator(file: SharedPath) -> str:
    """Return CR if the header ends in a bare CR. Otherwise return LF, so CRs in fields are data."""
    return (
        "\r"
        if re.match(rb'(?:[^"\r\n]++|"[^"]*+")*+\r(?!\n)', file.head(1 << 16))
        else "\n"
    )


def _parse_records(
    records_df: DataFrame, headers: Sequence[str], col_names: Sequence[str]
) -> DataFrame:
    text = col("line_text")
    mixed_eol_location = F.min(
        when(has_unquoted_line_break(text), expr("line_no || ' of ' || file_path"))
    )
    checkpointed = checkpoint(
        records_df.filter(text.rlike(r"[^\x00-\x20]")), torn=mixed_eol_location
    )
    if location := checkpointed.observed["torn"]:
        raise MalformedCsvError(f"Mixed line ends in line {location}")
    ddl = ", ".join(f"{name} string" for name in col_names)
    fields = from_csv(text, ddl, {"escape": '"'})
    parsed_df = with_header_flag(checkpointed.rows).withColumn("cells", fields)

    (headers_match,) = (
        parsed_df.filter("is_header").agg(expr("min(cells) <=> max(cells)")).first()
    )
    if not headers_match:
        raise MalformedCsvError(f"Not every file has the header {list(headers)}")
    return parsed_df.filter("NOT is_header").selectExpr(
        "cells.*", "file_path", "line_no AS place"
    )


def _apply_prefix_scan(
    scan_fn: Callable[..., DataFrame], lines_df: DataFrame, **exprs: Column
) -> DataFrame:
    block_id = expr(f"line_no DIV {small_group_rows(lines_df.sparkSession)}")
    return scan_fn(
        lines_df.withColumn("block", block_id),
        ["file_path"],
        "block",
        ["line_no"],
        **exprs,
    )


def _join_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines into one row, keyed by its first line number."""
    line_no = col("line_no")
    is_start = col("opens")
    boundaries = Lookup.of(_find_record_boundaries(lines_df))
    _check_unclosed_quotes(boundaries.rows)
    tagged_df = _apply_prefix_scan(
        with_preceding_max,
        lines_df.join(boundaries.hinted, ["file_path", "line_no"], "left"),
        last_open=when(is_start, line_no),
        last_close=when(~is_start, line_no),
    ).selectExpr(
        *lines_df.columns,
        "CASE WHEN opens THEN line_no"
        " WHEN last_close IS NULL OR last_close < last_open THEN last_open END AS first_line",
    )
    multiline_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file_path", "first_line")
        .agg(
            array_join(collect_ordered_list("line_text", "line_no"), "\n").alias(
                "line_text"
            )
        )
        .withColumnRenamed("first_line", "line_no")
    )
    return (
        tagged_df.filter("first_line IS NULL")
        .drop("first_line")
        .unionByName(multiline_df)
    )


def _check_unclosed_quotes(boundaries_df: DataFrame) -> None:
    """Raise if a quoted field runs to the end of the file or into another field's opening quote."""
    file_stats_df = boundaries_df.groupBy("file_path").agg(
        max_by("opens", "line_no").alias("ends_open"),
        F.min(when(col("is_bad"), col("line_no"))).alias("bad_line"),
    )
    if (
        malformed := file_stats_df.filter("ends_open OR bad_line IS NOT NULL")
        .orderBy("file_path")
        .first()
    ):
        starts_df = boundaries_df.filter(
            col("opens") & (col("file_path") == malformed.file_path)
        )
        if malformed.bad_line:
            starts_df = starts_df.filter(col("line_no") < malformed.bad_line)
        (line_no,) = starts_df.agg(F.max("line_no")).first()
        raise MalformedCsvError(
            f"Unclosed quote in line {line_no} of {malformed.file_path}"
        )


def _find_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the first (``opens``) and last lines of each multiline record.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state
    at the start of a line is therefore the last reset value, inverted once per toggle since then.
    """
    text = col("line_text")
    quoted_df = lines_df.filter(text.contains('"')).select(
        "file_path",
        "line_no",
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(text, starts_inside=True).alias("from_inside"),
        closes_badly(text).alias("closes_badly"),
    )
    toggle_flag = expr("int(from_outside AND NOT from_inside)")
    toggles_df = _apply_prefix_scan(
        with_preceding_sum, checkpoint(quoted_df).rows, flips=toggle_flag
    )
    reset_expr = (
        "IF(from_outside = from_inside, struct(line_no, from_inside, flips), NULL)"
    )
    state_df = _apply_prefix_scan(
        with_preceding_max, checkpoint(toggles_df).rows, settled=expr(reset_expr)
    )
    in_quotes = expr(
        "(flips + coalesce(int(settled.from_inside) - settled.flips, 0)) % 2 = 1"
    )
    is_boundary = when(in_quotes, ~col("from_inside")).otherwise(col("from_outside"))
    is_malformed = in_quotes & col("closes_badly")
    boundaries_df = state_df.filter(is_boundary | is_malformed)
    return boundaries_df.select(
        "file_path",
        "line_no",
        (~in_quotes).alias("opens"),
        is_malformed.alias("is_bad"),
    )
