"""Parse rows from the INSERT statements in database dumps.

A statement runs from a line that starts with INSERT INTO to the next line that ends in a
semicolon. Neither a file nor a statement has to fit in one task: block-wise prefix scans assign
lines to statements, and running counts of quotes and parentheses split statements into tuples.
Small statements whose lines contain only complete tuples without nested parentheses skip the
counting and take a regex fast path.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyhouse.functions.cells import coalesce_zero, trimmed
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import collect_ordered_list
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.scans import with_preceding_max, with_preceding_sum
from tallyhouse.operators.sizing import small_group_rows

STATEMENT_KEY = ["file_path", "opened_at"]
# A statement counts as small if it is at most small_group_rows() * BYTES_PER_ROW bytes.
BYTES_PER_ROW = 64

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_STRING = r"'[^']*+'"
_UNTIL_OPEN_PAREN = rf"(?:[^(']++|{_STRING})*+"
_FLAT_TUPLE = rf"{_UNTIL_OPEN_PAREN}\(((?:[^()']++|{_STRING})*+)\)"
_VALUE_AFTER_COMMA = rf",((?:[^,']++|{_STRING})*+)"
_INSERT_PREFIX = r"(?i)^INSERT\s+INTO"
_TABLE = rf"{_INSERT_PREFIX}\s*+((?:`[^`]*+`\.?)++|[^\s(]++)"
_INSERT_HEADER = rf"{_TABLE}\s*+(?:\([^)]*+\)\s*+)?VALUES\b"


def parse_insert_tuples(lines_df: DataFrame) -> DataFrame:
    """Parse the numbered lines of dump files into one row per inserted tuple.

    Output columns are ``file_path``, ``line_no`` (the statement's first line), ``tuple_no``
    (1-based), ``head`` (the statement through VALUES), ``table_name`` and ``cells``. Unterminated
    statements and unclosed tuples are skipped.
    """
    lines_per_block = small_group_rows(lines_df.sparkSession)
    statement_lines_df = checkpoint(
        _extract_statement_lines(lines_df, lines_per_block)
    ).rows
    is_flat = _text_after_table_name().rlike(
        rf"^(?:{_FLAT_TUPLE})*+{_UNTIL_OPEN_PAREN}\z"
    )
    is_large = F.sum(octet_length("text")) > lines_per_block * BYTES_PER_ROW
    is_terminated = F.max("closes")
    statements_df = statement_lines_df.groupBy(*STATEMENT_KEY).agg(
        is_terminated.alias("finished"),
        (is_large | is_terminated & ~bool_and(is_flat)).alias("is_hard"),
    )
    complex_statements = checkpoint(statements_df.filter("is_hard").drop("is_hard"))

    if complex_statements.count:
        tagged_df = Lookup.of(complex_statements.rows).joined_to(
            statement_lines_df, STATEMENT_KEY, "left"
        )
        tuples_df = _parse_tuples_by_regex(
            tagged_df.filter("finished IS NULL")
        ).unionByName(_parse_tuples_by_depth(tagged_df.filter("finished")))
    else:
        tuples_df = _parse_tuples_by_regex(statement_lines_df)
    return tuples_df.select(
        "file_path",
        col("opened_at").alias("line_no"),
        (col("tuple_index") + 1).cast("int").alias("tuple_no"),
        "head",
        "table_name",
        transform(transform("values", trimmed), _parse_sql_value).alias("cells"),
    )


def parse_column_list() -> Column:
    """Extract the lowercase column names from ``head``, or null if it has no column list."""
    column_list = regexp_substr("head", lit(r"(?<=\()[^)]*+"))
    return split(lower(regexp_replace(column_list, r'[`"\s]', "")), ",")


def _parse_sql_value(value: Column) -> Column:
    """Convert a trimmed SQL value to an unquoted string. NULL and empty values become null."""
    unquoted = replace(value.substr(lit(2), length(value) - 2), lit("''"), lit("'"))
    return (
        when(value.rlike(r"(?i)^(?:NULL|'')?\z"), None)
        .when(value.startswith("'") & value.endswith("'"), unquoted)
        .otherwise(value)
    )


def _extract_statement_lines(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Return each statement's trimmed lines, with its first line number as ``opened_at``."""
    text, line_no = col("text"), col("line_no")
    sql_lines_df = (
        lines_df.select("file_path", "line_no", trimmed("line_text").alias("text"))
        .filter(~text.rlike(r"^(?:--|/\*|\z)"))
        .withColumns(
            {
                "opens": text.rlike(_INSERT_PREFIX),
                "closes": text.endswith(";"),
                "block": expr(f"line_no DIV {lines_per_block}"),
            }
        )
    )
    scanned_df = with_preceding_max(
        sql_lines_df,
        ["file_path"],
        "block",
        ["line_no"],
        last_open=when(col("opens"), line_no),
        last_close=when(col("closes"), line_no),
    )
    start_line_no = expr(
        "CASE WHEN opens THEN line_no"
        " WHEN last_close IS NULL OR last_close < last_open THEN last_open END"
    )
    return scanned_df.select(
        "file_path",
        start_line_no.alias("opened_at"),
        "block",
        "line_no",
        "closes",
        "text",
    ).filter("opened_at IS NOT NULL")


def _concat_ordered_text(order_by: list[str], separator: str = "") -> Column:
    return array_join(collect_ordered_list("text", *order_by), separator).alias("text")


def _text_through_table_name() -> Column:
    """Return a statement's first line through the table name, or "" for any other line.

    Quotes and parentheses in this prefix must not be treated as delimiters.
    """
    prefix = when(
        col("line_no") == col("opened_at"), regexp_substr("text", lit(_TABLE))
    )
    return coalesce(prefix, lit(""))


def _text_after_table_name() -> Column:
    return substr("text", length(_text_through_table_name()) + 1)


def _with_insert_header(statements_df: DataFrame) -> DataFrame:
    """Add ``head`` and ``table_name`` columns, parsed from the start of each statement."""
    with_header_df = statements_df.withColumn(
        "head", regexp_substr("text", lit(_INSERT_HEADER))
    )
    table_name = lower(translate(regexp_extract("head", _TABLE, 1), "`", ""))
    return with_header_df.withColumn("table_name", table_name)


def _split_tuple_values(tuple_body: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), tuple_body), lit(_VALUE_AFTER_COMMA), 1)


def _count_parentheses(text: Column) -> tuple[Column, Column]:
    """Count the opening and closing parentheses outside string literals."""
    without_literals = regexp_replace(text, r"'[^']*+'?", "")
    return regexp_count(without_literals, lit(r"\(")), regexp_count(
        without_literals, lit(r"\)")
    )


def _rejoin_function_calls(parts: Column) -> Column:
    """Rejoin values that were split on a comma inside parentheses, such as ``f(1, 2)``."""

    def merge_part(acc: Column, part: Column) -> Column:
        last_value = try_element_at(acc, lit(-1))
        open_count, close_count = _count_parentheses(last_value)
        preceding_values = F.slice(acc, 1, size(acc) - 1)
        merged = array_append(preceding_values, concat_ws(",", last_value, part))
        return when(open_count > close_count, merged).otherwise(array_append(acc, part))

    return aggregate(parts, array().cast("array<string>"), merge_part)


def _parse_tuples_by_regex(lines_df: DataFrame) -> DataFrame:
    concatenated_df = lines_df.groupBy(*STATEMENT_KEY).agg(
        _concat_ordered_text(["line_no"], " "), F.max("closes").alias("closes")
    )
    statements_df = _with_insert_header(concatenated_df.filter("closes"))
    body = substr("text", length("head") + 1)
    exploded_tuples = posexplode(regexp_extract_all(body, lit(rf"\G{_FLAT_TUPLE}"), 1))
    statement_cols = [*STATEMENT_KEY, "head", "table_name"]
    tuples_df = statements_df.select(
        *statement_cols, exploded_tuples.alias("tuple_index", "tuple")
    )
    return tuples_df.select(
        *statement_cols, "tuple_index", _split_tuple_values("tuple").alias("values")
    )


def _parse_tuples_by_depth(lines_df: DataFrame) -> DataFrame:
    """Parse tuples by splitting statements into segments at top-level closing parentheses.

    Each closed segment ends with a tuple, except that the first may end with a column list.
    """
    segments_df = checkpoint(_split_at_top_level_parens(lines_df)).rows
    leading_segments = segments_df.filter("piece < 2").groupBy(*STATEMENT_KEY)
    leading_segments = leading_segments.agg(
        F.max("lead").alias("lead"), _concat_ordered_text(["piece"])
    )
    headers_df = _with_insert_header(
        leading_segments.withColumn("text", concat("lead", "text"))
    ).selectExpr(
        *STATEMENT_KEY,
        "head",
        "table_name",
        "int(contains(substr(head, length(lead) + 1), '(')) AS first_piece",
    )
    with_header_df = Lookup.of(headers_df).joined_to(
        segments_df.filter("is_closed"), STATEMENT_KEY
    )
    tuple_body = regexp_extract("text", rf"(?s)^{_UNTIL_OPEN_PAREN}\((.*)\)\z", 1)
    parts = _split_tuple_values(tuple_body)
    return with_header_df.filter("piece >= first_piece").select(
        *STATEMENT_KEY,
        "head",
        "table_name",
        expr("piece - first_piece AS tuple_index"),
        when(tuple_body.contains("("), _rejoin_function_calls(parts))
        .otherwise(parts)
        .alias("values"),
    )


def _split_at_top_level_parens(lines_df: DataFrame) -> DataFrame:
    """Split statements after each top-level closing parenthesis outside string literals.

    The number of preceding quotes determines whether a position is inside a string, and the
    preceding unquoted parentheses give its nesting depth, so both are computed as running sums.
    """
    order_by = ["line_no", "part_no"]

    def apply_scan(
        scan_fn: Callable[..., DataFrame], df: DataFrame, **exprs: Column
    ) -> DataFrame:
        return scan_fn(checkpoint(df).rows, STATEMENT_KEY, "block", order_by, **exprs)

    line_parts = split(concat(_text_after_table_name(), lit(" ")), r"(?<=\))")
    exploded_parts = posexplode(line_parts).alias("part_no", "text")
    with_prefix_df = lines_df.withColumn("lead", _text_through_table_name())
    parts_df = with_prefix_df.select(
        *STATEMENT_KEY, "block", "line_no", "lead", exploded_parts
    )

    parts_df = apply_scan(
        with_preceding_sum, parts_df, quotes_before=regexp_count("text", lit("'"))
    )
    requoted_text = expr("""IF(quotes_before % 2 = 1, "'" || text, text)""")
    open_count, close_count = _count_parentheses(requoted_text)
    parts_df = parts_df.withColumns(
        {"closings": close_count, "deepening": open_count - close_count}
    )

    parts_df = apply_scan(with_preceding_sum, parts_df, depth_before=col("deepening"))
    depth = col("depth_before") + col("deepening")
    # An unmatched closing parenthesis must not lower the depth for the rest of the statement.
    parts_df = apply_scan(with_preceding_max, parts_df, strays=greatest(-depth, lit(0)))
    is_segment_end = (col("closings") > 0) & (depth + coalesce_zero("strays") == 0)
    parts_df = apply_scan(
        with_preceding_sum, parts_df, piece=is_segment_end.cast("int")
    )
    return parts_df.groupBy(*STATEMENT_KEY, "piece").agg(
        _concat_ordered_text(order_by),
        F.max("lead").alias("lead"),
        F.max(is_segment_end).alias("is_closed"),
    )
