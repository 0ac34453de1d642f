import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm import recurrences, substrings
from tallyhouse.llm.expected_sql import PASSAGE_REMOVALS
from tallyhouse.llm.queries import repeated_passage_removals
from tallyhouse.llm.substrings import PassageAutomaton, remove_repeated_passages
from tallyhouse.operators import lookups
from tallyhouse.operators.frames import dataframe_from_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    generate_prose,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_trim(docs, width):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for i in range(len(words) - width + 1):
            min_id_by_window.setdefault(tuple(words[i : i + width]), doc_id)
    for doc_id, words in tokenized_docs:
        removed = set()
        for i in range(0 if doc_id is None else len(words) - width + 1):
            if min_id_by_window[tuple(words[i : i + width])] < doc_id:
                removed.update(range(i, i + width))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_trimmed_exactly(rows, docs, width):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]
    assert_same_rows(actual, brute_force_trim(docs, width))
    assert all(sum(span.words for span in row.removed) == row.n_removed for row in rows)


def test_removes_passage_from_later_documents_and_preserves_whitespace(spark):
    docs = [
        (2, "Intro:\n\na  b\tc d\nOutro. a b"),
        (1, "x a b c y b c d"),
        (3, "a b a b"),
    ]
    rows = (
        remove_repeated_passages(documents(spark, docs), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        "x a b c y b c d",
        "Intro:\n\nOutro. a b",
        "a b a b",
    ]
    assert [row.removed for row in rows] == [[], [(1, 4)], []]


@pytest.mark.parametrize(
    "shard_bytes, bits_per_shuffle", [(4 << 20, 12), (1500, 12), (1500, 2)]
)
def test_overlapping_passage_removal_matches_brute_force(
    spark, monkeypatch, uncoalesced, shard_bytes, bits_per_shuffle
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(recurrences, "BITS_PER_SHUFFLE", bits_per_shuffle)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 70))) for _ in range(200)]
    docs = [
        (rng.randrange(150), text)
        for text in [*texts, "a " * 40, "a " * 9, "a b " * 20]
    ]
    rows = remove_repeated_passages(documents(spark, docs, partitions=7), 6).collect()
    assert_trimmed_exactly(rows, docs, 6)


def test_handles_edge_cases_long_duplicates_and_common_passage(spark, tiny_tasks):
    shared = generate_prose(55, 0)
    docs = [
        *(
            (
                doc_id,
                f"{generate_prose(20, doc_id)} {shared} {generate_prose(3, -doc_id)}",
            )
            for doc_id in range(1, 60)
        ),
        *((60 + size, " ".join(shared.split()[:size])) for size in (12, 13)),
        (None, shared),
        (905, f"{generate_prose(30, 905)} {shared}"),
        (
            999,
            generate_prose(60_000, 911).replace(
                generate_prose(30_000, 911)[-40:], "edited"
            ),
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = remove_repeated_passages(
        with_clashing_columns(documents(spark, docs))
    ).collect()
    assert_trimmed_exactly(rows, docs, 13)
    assert all(map(has_its_extra_columns, rows))
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(docs)


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_duplicate_rows_are_searched_once(spark, monkeypatch, broadcast_bytes):
    searched_row_counts = []

    def recurring_runs_spy(texts_df, *args):
        searched_row_counts.append(texts_df.count())
        return recurrences.recurring_runs(texts_df, *args)

    monkeypatch.setattr(substrings, "recurring_runs", recurring_runs_spy)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    repeated = f"{generate_prose(20, 1)}\n{generate_prose(30, 2)}"
    docs = [
        (1, generate_prose(20, 1)),
        (2, generate_prose(30, 2)),
        (3, repeated),
        *[(2, repeated)] * 90,
    ]
    docs += [(4, None), (4, None), (4, ""), (None, repeated), (None, repeated)]
    indexed_docs = [(*doc, i) for i, doc in enumerate(docs)]
    docs_df = dataframe_from_rows(
        spark, indexed_docs, "doc_id long, text string, original long"
    )
    rows = (
        remove_repeated_passages(docs_df.repartition(3)).orderBy("original").collect()
    )
    assert_trimmed_exactly(rows, docs, 13)
    assert [(row.doc_id, row.original) for row in rows] == [
        row[::2] for row in indexed_docs
    ]
    assert [row.text for row in rows[-5:]] == [text for _, text in docs[-5:]]
    assert searched_row_counts == [5]


@pytest.mark.parametrize(
    "texts",
    [["spam " * 5000], [f"{number} {'spam ' * 13}" for number in range(500)]],
    ids=["one text", "many texts"],
)
def test_hot_window_within_one_doc_id_is_emitted_once(texts):
    rows = [
        {"row_id": i, "doc_id": 7, "text": text.encode()}
        for i, text in enumerate(texts)
    ]
    (blocks,) = recurrences._emit_window_blocks(
        [pa.RecordBatch.from_pylist(rows)], 13, 16, 15
    )
    emitted = recurrences._deserialize_records(
        blocks["windows"].drop_null().to_pylist(), recurrences._WINDOW_DTYPE
    )
    assert 0 < len(emitted) == len(set(emitted["hash"]))


@pytest.mark.parametrize("bits_per_shuffle, broadcast_bytes", [(12, 64 << 20), (2, 0)])
def test_hot_window_removal_matches_brute_force(
    spark, monkeypatch, uncoalesced, bits_per_shuffle, broadcast_bytes
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 3000)
    monkeypatch.setattr(recurrences, "BITS_PER_SHUFFLE", bits_per_shuffle)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    docs = [
        (1, "x a a a y"),
        (2, "p q r s"),
        (3, "k l m"),
        (90, "u v w"),
        (91, "z z z"),
    ]
    docs += [
        (doc_id, f"x {'a ' * 200} y {doc_id} {'b c ' * 150}")
        for doc_id in range(10, 30)
    ]
    # Cover hot keys that arise in the first task, in a later task, and with no earlier occurrence.
    for passage, repeat_count in [("p q r s", 700), ("k l m", 300), ("u v w", 700)]:
        docs += [(50, f"{number} {passage} {number}") for number in range(repeat_count)]
    docs += [(60, "z " * 500), (None, "a " * 500)]
    rows = remove_repeated_passages(documents(spark, docs, partitions=7), 3).collect()
    assert_trimmed_exactly(rows, docs, 3)


def test_automaton_matches_only_exact_passages_from_earlier_documents():
    automaton = PassageAutomaton(
        [(b"a b c", 9), (b"a b c", 1), (b"x y z", 1), (b"c d e", 5)]
    )
    match_mask = automaton.covered(b"a b c d e x y zz a b c".split(), doc_id=5)
    assert match_mask.tolist() == [1, 1, 1, 0, 0, 0, 0, 0, 1, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_passage_removals(spark, sample_dir), sample_dir, PASSAGE_REMOVALS
    )
