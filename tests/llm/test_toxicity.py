"""Tests for toxicity scoring. All insults and obfuscated variants are synthetic."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.lexicon import TermMatcher, folded, normalize_words
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    fit_lexicon,
    labelled_examples,
    score_toxicity,
)
from tallyhouse.operators.frames import dataframe_from_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    generate_prose,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER!",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "«loser»",
        "loser$$$",
    ],
)
def test_obfuscated_words_normalize_to_canonical_form(disguise):
    assert normalize_words(f"a {disguise}\nb") == ["a", folded("loser"), "b"]


def test_normalization_preserves_numbers_and_accents():
    assert normalize_words("455 año, ANO") == ["455", "año", "ano"]


def test_term_counts_match_brute_force_search():
    terms = ["a", "b c", "a b", "cc"]
    exceptions = ["c a b", "b c c"]
    rng = random.Random(0)
    matcher = TermMatcher(terms, exceptions)
    for _ in range(300):
        words = rng.choices(["a", "b", "c", "cc", "ab"], k=rng.randint(0, 30))
        spans = {
            (start, end): " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, min(start + 3, len(words)) + 1)
        }
        exception_spans = [
            span for span, phrase in spans.items() if phrase in exceptions
        ]
        assert matcher.count(words) == Counter(
            phrase
            for (start, end), phrase in spans.items()
            if phrase in terms
            and not any(a <= start and end <= b for a, b in exception_spans)
        )


def test_scores_account_for_weights_length_and_exceptions(spark):
    lexicon = Lexicon.of({"trash": 0.5, "shut up": 0.25}, ["Trash can"])
    long_text = f"{generate_prose(199, 1)} trash"
    texts = [
        "Tr4sh! Shut\nup.",
        long_text,
        "the trash-can",
        "trashy",
        "trash can trash",
    ]
    rows = (
        score_toxicity(documents(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    raw_scores = [-math.log(1 - row.score) for row in rows]
    assert raw_scores == pytest.approx([0.75, 0.25, 0, 0, 0.5])
    assert rows[0].terms == ["shut up", "trash"]


@pytest.mark.parametrize("lexicon", [STARTER_LEXICON, Lexicon({})])
def test_edge_case_rows_score_zero_and_preserve_columns(spark, lexicon):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)).withColumn(
        "score", lit("old")
    )
    rows = score_toxicity(docs_df, lexicon).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert all(row.score == 0 and has_its_extra_columns(row) for row in rows)
    assert score_toxicity(documents(spark, []), lexicon).collect() == []


def test_scoring_runs_udf_once_and_allows_column_pruning_and_filter_pushdown(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, "you idiot"), (2, "you idiot"), (3, "hello")])
    extra_columns = ["INTERVAL 14 MONTHS AS age", "'old' AS TERMS", "'wide' AS unused"]
    docs_df.selectExpr("*", *extra_columns).write.parquet(f"{tmp_path}/docs")
    scored_df = score_toxicity(spark.read.parquet(f"{tmp_path}/docs"))
    flagged_df = scored_df.where("score > 0.3 AND doc_id > 1").selectExpr(
        "doc_id", "int(age)", "terms"
    )
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThan(doc_id,1)" in plan and "unused" not in plan
    assert flagged_df.collect() == [(2, 14, ["idiot"])]


def test_fit_lexicon_learns_insults_without_overfitting_to_duplicates(spark):
    insults = ["zorkish", "grubnak", "snarvex"]
    clean = [(i, generate_prose(80, i)) for i in range(60)]
    toxic = [
        (i, f"{generate_prose(80, i)} {insults[i % 3]} {insults[i % 2]}")
        for i in range(60, 90)
    ]
    duplicates = [
        (i, f"{generate_prose(80, 99)} {' '.join(insults)}") for i in range(100, 140)
    ]
    labels = [
        (doc_id, int(doc_id >= 60)) for doc_id, _ in [*clean, *toxic, *duplicates]
    ]
    edge_case_labels = [(None, 1), (900, 1), (901, None), (61, 0), (61, 1), (5000, 1)]
    examples_df = labelled_examples(
        documents(spark, [*clean, *toxic, *duplicates, *EDGE_CASE_DOCUMENTS]),
        dataframe_from_rows(
            spark, [*labels, *edge_case_labels], "doc_id long, toxic int"
        ),
    )
    lexicon = fit_lexicon(examples_df, Lexicon({}), max_toxic_examples=50)
    assert {term for term, weight in lexicon.weights.items() if weight > 0.3} == set(
        insults
    )


@pytest.mark.parametrize("seed", [200, 201])
def test_large_duplicate_group_is_sampled_without_dominating(spark, seed):
    insults = ["zorkish", "grubnak", "snarvex"]
    clean = [(generate_prose(40, i), False) for i in range(60)]
    toxic = [
        (f"{generate_prose(40, i)} {insults[i % 3]}", True) for i in range(60, 180)
    ]
    duplicate = (f"{generate_prose(40, seed)} vexmug", True)
    examples_df = dataframe_from_rows(
        spark, [*clean, *toxic, *[duplicate] * 90], "text string, toxic boolean"
    )
    lexicon = fit_lexicon(examples_df, Lexicon({}), max_toxic_examples=30)
    assert (
        score_toxicity(examples_df, lexicon).where("(score >= 0.3) != toxic").count()
        == 0
    )
    assert (
        fit_lexicon(examples_df.repartition(5), Lexicon({}), max_toxic_examples=30)
        == lexicon
    )


def test_fit_lexicon_returns_starter_lexicon_for_empty_input(spark):
    assert (
        fit_lexicon(dataframe_from_rows(spark, [], "text string, toxic boolean"))
        == STARTER_LEXICON
    )


def test_held_out_precision_accuracy_and_recall_meet_thresholds(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").collect()
    assert mean(row.toxic for row in held_out if row.predicted) > 0.95
    assert mean(row.predicted == row.toxic for row in held_out) > 0.98
    # Exclude low-quality documents from recall: some are labelled toxic but have no abusive text left.
    assert mean(row.predicted for row in held_out if row.toxic and row.quality) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels").toPandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = sorted(toxicity_scores(spark, sample_dir).collect())
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scores
    assert set(labels.doc_id[is_held_out]) < {
        row.doc_id for row in scores if row.held_out
    }
