"""Test distributed operators against brute-force results on data with a skewed group and value."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhouse.operators import lookups
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import join_null_safe, dataframe_from_rows
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.merge import first_per_key, last_per_key, upsert, with_new_ids
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.operators.ranking import with_row_numbers, with_global_ranks
from tallyhouse.operators.scans import with_preceding_max, with_preceding_sum
from tallyhouse.operators.search import with_leading_counts
from tallyhouse.operators.sizing import SMALL_GROUP_SETTING
from tests.comparing import assert_same_rows


@pytest.fixture(params=["whole", "split"])
def either_path(request):
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def half_zeros(spark):
    """Return 60,000 values, half of them 0, in a session with partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(SMALL_GROUP_SETTING, 3)
    return session.range(60_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS x"
    )


def max_rows_per_task(df, computed_col: str) -> int:
    stats_df = df.groupBy(spark_partition_id()).agg(
        F.count(computed_col), F.sum(computed_col)
    )
    return max(row_count for _, row_count, _ in stats_df.collect())


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)

    def sample() -> float:
        return rng.choice(
            [0.0, -0.0, float(rng.randrange(9)), rng.lognormvariate(0, 9)]
        )

    groups = ["hot"] * 20 + [None] * 5 + list("abcde")
    return [
        (n, rng.choice(groups) if n else "alone", sample(), -sample())
        for n in range(count)
    ]


def create_skewed_df(spark, count: int):
    df = dataframe_from_rows(
        spark, make_skewed_rows(count), "id int, team string, x double, y double"
    )
    return df.repartition(8, "id")


def test_binary_search_counts_leading_elements(spark):
    values = [1, 3, 3, 3, 5, 8, 8, 9]
    df = spark.range(11).withColumn("values", lit(values))
    result_df = with_leading_counts(
        df, len(values), {"smaller": "get(values, {index}) < id"}
    )
    expected = {x: sum(value < x for value in values) for x in range(11)}
    assert dict(result_df.select("id", "smaller").collect()) == expected


def test_global_ranks_count_preceding_and_tied_rows(spark, either_path):
    rows = make_skewed_rows(600)
    ranked = with_global_ranks(
        checkpoint(create_skewed_df(spark, 600)), ["x"], ["team"], dense=True
    ).collect()
    assert len(ranked) == len(rows)
    for row in ranked:
        group_values = [x for _, team, x, _ in rows if team == row.team]
        assert row.rows_before == sum(x < row.x for x in group_values)
        assert row.rows_through == sum(x <= row.x for x in group_values)
        assert row.values_before == len({x for x in group_values if x < row.x})
        assert row.group_rows == len(group_values)


def test_global_ranks_distribute_skewed_data_across_tasks(half_zeros):
    assert (
        max_rows_per_task(
            with_global_ranks(checkpoint(half_zeros), ["x"]), "rows_through"
        )
        < 20_000
    )


def test_row_numbers_follow_code_point_order_with_nulls_first(spark, either_path):
    names = ["", " a", "Z", "a", "é", "～", "😀", '"', *(f"n{n}" for n in range(50))]
    df = dataframe_from_rows(spark, [(name,) for name in [*names, None]], "name string")
    row_numbers = dict(with_row_numbers(df, ["name"], "position", above=10).collect())
    assert row_numbers == {name: n for n, name in enumerate([None, *sorted(names)], 11)}


@pytest.mark.parametrize("count", [1, 2, 40_000])
def test_quantiles_match_numpy(spark, either_path, count):
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 0.99, 1]
    df = create_skewed_df(spark, count).withColumn("unknown", lit(None).cast("double"))
    actual = Distribution(df, ["x", "y", "unknown"]).quantiles(probabilities)
    _, _, xs, ys = zip(*make_skewed_rows(count), strict=True)
    assert actual["x"] == pytest.approx(np.quantile(xs, probabilities), rel=1e-12)
    assert actual["y"] == pytest.approx(np.quantile(ys, probabilities), rel=1e-12)
    assert actual["unknown"] == [None] * len(probabilities)


def test_running_aggregates_span_blocks_and_gaps(spark):
    rows = [
        (team, n, None if n % 5 else n % 11) for team in "ab" for n in range(0, 200, 3)
    ]
    df = dataframe_from_rows(spark, rows, "team string, n int, v int")
    blocks_df = df.withColumn("b", expr("n DIV 7"))
    summed_df = with_preceding_sum(blocks_df, ["team"], "b", ["n"], total=col("v"))
    actual = with_preceding_max(summed_df, ["team"], "b", ["n"], top=col("v")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            v for team, n, v in rows if team == row.team and n < row.n and v is not None
        ]
        assert (row.total, row.top) == (sum(preceding), max(preceding, default=None))


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [("a", 1, "x"), ("a", 2, None), (None, 3, "y")]
    df = dataframe_from_rows(spark, rows, "k string, n int, v string")
    assert set(last_per_key(df, ["k"], "n").collect()) == {
        ("a", 2, None, 2),
        (None, 3, "y", 1),
    }
    assert set(first_per_key(df, ["k"], "n").collect()) == {
        ("a", 1, "x", 2),
        (None, 3, "y", 1),
    }


def test_new_ids_are_distinct_and_independent_of_partitioning(spark):
    first, second = (
        dict(
            with_new_ids(
                spark.range(40_000, numPartitions=n), ["id"], "new", above=7
            ).collect()
        )
        for n in (1, 9)
    )
    assert first == second
    assert len(set(first.values())) == 40_000
    assert min(first.values()) > 7


@pytest.mark.parametrize(
    ("update", "matched"),
    [(["a", "b"], (None, None)), (["a"], (None, 2)), ([], (1, 2))],
)
def test_upsert_updates_only_listed_columns(spark, update, matched):
    target_df = dataframe_from_rows(
        spark, [(1, 1, 2), (2, 3, 4)], "k int, a int, b int"
    )
    source_df = dataframe_from_rows(spark, [(1, None), (3, 9)], "k int, a int")
    assert set(upsert(target_df, source_df, ["k"], update).collect()) == {
        (1, *matched, "updated"),
        (2, 3, 4, "kept"),
        (3, 9, None, "inserted"),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("limit", "is_small"), [(10**6, True), (10, False)])
def test_broadcast_and_salted_lookups_match_null_safe_join(
    spark, monkeypatch, tiny_tasks, limit, is_small, how
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    teams_df = dataframe_from_rows(
        spark, [("hot", 1), (None, 2), ("a", 3), ("z", 4)], "team string, n int"
    )
    df = create_skewed_df(spark, 600)
    lookup = Lookup.of(teams_df)
    assert lookup.is_small == is_small
    expected = join_null_safe(df, teams_df, ["team"], how).collect()
    assert_same_rows(lookup.joined_to(df, ["team"], how).collect(), expected)


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    half_zeros, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    lookup = Lookup.of(half_zeros.distinct().withColumn("twice", col("x") * 2))
    assert max_rows_per_task(lookup.joined_to(half_zeros, ["x"]), "twice") < 20_000
