import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, xxhash64

from tallyhouse.llm.expected_sql import QUALITY_COUNTS
from tallyhouse.llm.quality import QualityRule, assess_quality, filter_by_quality
from tallyhouse.llm.queries import quality_verdicts
from tallyhouse.llm.tables import read_table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    generate_prose,
    uses_python_udf,
    with_clashing_columns,
)

# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(49, 1),
    "odd_word_length": f"{generate_prose(60, 1)} {'x' * 400}",
    "many_symbols": f"{generate_prose(60, 1)}#*$%&|<",
    "few_stop_words": generate_prose(60, 1).replace("the", "zzz"),
    "repeated_phrases": f"{generate_prose(30, 1)} {generate_prose(30, 1)}",
    "repeated_lines": "\nmore\n".join(
        [generate_prose(60, 1), "more", generate_prose(9, 2), "more", ""]
    ),
    "mostly_bullets": "\n".join(f"• {generate_prose(10, seed)}" for seed in range(6)),
    "cut_off_lines": "...\n".join(generate_prose(20, seed) for seed in range(3)),
}


def test_each_rule_rejects_violations_and_bounds_are_inclusive(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_prose(50, 1),
        f"{generate_prose(60, 1)}######",
    ]
    rows = (
        assess_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.broken_rules for row in rows] == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
        [],
    ]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True, True]


@pytest.mark.parametrize(
    "rules, kept", [([], 2), ([QualityRule("long", "n_words", highest=1)], 1)]
)
def test_custom_rules_replace_defaults(spark, rules, kept):
    assert (
        filter_by_quality(documents(spark, [(1, None), (2, "a b")]), rules).count()
        == kept
    )


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#é😀  \n\r", k=rng.randint(0, 150))) for _ in range(300)
    ]
    texts = [
        *random_texts,
        "a a a",
        "a a a a",
        *(text for _, text in EDGE_CASE_DOCUMENTS[:-1]),
    ]
    documents(spark, enumerate(texts)).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    counts_df = quality_verdicts(spark, str(tmp_path)).drop("kept")
    assert_matches_sql(counts_df, str(tmp_path), QUALITY_COUNTS)


def test_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).select(F.hex(xxhash64("id")).alias("word"))
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        collect_list("word").alias("words")
    )
    word_a, word_b = hash_groups_df.where("size(words) = 2").first().words
    assessed_df = assess_quality(documents(spark, [(1, f"{word_a} x y {word_b} x y")]))
    assert assessed_df.first().n_repeat_words == 0


def test_filter_returns_valid_rows_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)).withColumn(
        "kept", lit("mine")
    )
    rows = filter_by_quality(docs_df).collect()
    expected = [doc for doc in EDGE_CASE_DOCUMENTS if " the " in (doc[1] or "")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(has_its_extra_columns(row) and row.kept == "mine" for row in rows)
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_filter_splits_text_once_without_shuffle(spark, sample_dir):
    filtered_df = filter_by_quality(read_table(spark, sample_dir, "documents"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("x0D]+, 0)") == 1
        and "Exchange" not in plan
        and not uses_python_udf(filtered_df)
    )


def test_report_matches_reference_sql_and_labels(spark, sample_dir):
    report_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(report_df.drop("kept"), sample_dir, QUALITY_COUNTS)
    for row in report_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect():
        assert row.kept == (row.quality == 1 and not row.base_failed)
