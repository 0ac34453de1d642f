"""Tests for parsing, ratio and formatting expressions. All malformed values are synthetic."""

import random
from decimal import Decimal

from pyspark.sql.functions import array, col, lit, struct

from tallyhouse.functions import cells, display, periods, ratios
from tallyhouse.functions.csv_text import join_csv, split_csv
from tallyhouse.operators.frames import dataframe_from_rows
from tests import brute_force


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = dataframe_from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def generate_random_texts(fragments: list[str], count: int = 3000) -> set[str]:
    rng = random.Random(1)
    return {"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(count)}


def test_amount_parses_accounting_notation_and_returns_null_for_invalid_input(spark):
    valid = {
        "1,23,456.50": "123456.5",
        "(840)": "-840",
        "8.49E+02": "849",
        "\t-.005": "-0.01",
    }
    valid |= {"1e-999999999": "0", "(0.0e99)": "0"}
    invalid = [
        None,
        "-",
        "12%",
        "inf",
        "(-5)",
        "₹5",
        "1e16",
        "1e999999999",
        "1\n2",
        "١",
    ]
    expected = {cell: Decimal(value) for cell, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(spark, cells.amount("x"), expected) == expected


def test_amount_matches_python_decimal_parsing(spark):
    texts = generate_random_texts([*"0159.,()+-e \n", "99", "005"])
    expected = {text: brute_force.amount(text) for text in texts}
    assert evaluate_expression(spark, cells.amount("x"), texts) == expected


def test_currency_amounts_fall_back_to_zero(spark):
    expected = {"₹1,200": 1200, "(₹5)": -5, "n/a": 0, None: 0}
    assert evaluate_expression(spark, cells.currency_amount("x"), expected) == expected


def test_period_name_expands_only_two_digit_years(spark):
    expected = {
        "Mar-24": "Mar 2024",
        "oct-50 ": "oct 1950",
        "Dec-2012": "Dec-2012",
        "ttm": "TTM",
    }
    expected |= {None: None, " None": None}
    assert evaluate_expression(spark, periods.period_name("x"), expected) == expected


def test_parses_fiscal_year_and_trailing_year(spark):
    years_expr = array(periods.fiscal_year("x"), periods.trailing_year(col("x")))
    expected = {
        "Mar 2025 15": [2025, 2015],
        "FY25": [None, 2025],
        "TTM": [None, 9999],
        "123456": [1234, 3456],
        "Q1": [None, None],
    }
    assert evaluate_expression(spark, years_expr, expected) == expected


def test_parses_growth_horizon_and_rate(spark):
    growth_expr = struct(cells.growth_horizon("x"), cells.growth_rate("x"))
    expected = {
        "10 Years: 11%": (10, 0.11),
        "5 Years: -2.5%": (5, -0.025),
        "1 year:0%": (1, 0),
    }
    expected |= dict.fromkeys(
        [None, "TTM: 4%", "Last Year: 9%", "5 Years 14%"], (None, None)
    )
    assert evaluate_expression(spark, growth_expr, expected) == expected


def test_split_csv_matches_python_parser(spark):
    lines = generate_random_texts(['"', '"', ",", ",", "a", " ", "\\", "₹"])
    assert evaluate_expression(spark, split_csv("x"), lines) == {
        x: brute_force.split(x) for x in lines
    }


def test_join_csv_and_split_csv_round_trip(spark):
    lines = generate_random_texts(['"', ",", "a", " ", "\\"]) | {
        '"' + 'a""b,' * 100_000 + '"'
    }
    is_unchanged = split_csv(join_csv(split_csv("x"))) == split_csv("x")
    assert all(evaluate_expression(spark, is_unchanged, lines).values())


def test_division_by_zero_returns_null_or_configured_fallback(spark):
    ratios_expr = array(
        ratios.ratio(lit(1), "x"), ratios.ratio(lit(1), "x", on_zero=0.0)
    )
    expected = {4: [0.25, 0.25], 0: [None, 0], None: [None, None]}
    assert evaluate_expression(spark, ratios_expr, expected, "int") == expected


def test_clip_preserves_nulls(spark):
    expected = {-1.0: 0, 0.5: 0.5, 2.0: 1, None: None}
    assert (
        evaluate_expression(spark, ratios.clip(col("x"), 0.0, 1.0), expected, "double")
        == expected
    )


def test_percentages_round_ties_away_from_zero(spark):
    expected = {
        0.1005: "10.1%",
        -0.0345: "-3.5%",
        -0.0001: "0.0%",
        12345.0: "1234500.0%",
    }
    assert (
        evaluate_expression(
            spark, display.format_percentage(col("x")), expected, "double"
        )
        == expected
    )
