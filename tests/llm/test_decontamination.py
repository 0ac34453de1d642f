import random
import re
import string
from collections import Counter

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.queries import contaminated_documents
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    generate_prose,
    with_clashing_columns,
)

ITEMS = [(size, generate_prose(size, size)) for size in (5, 9, 14, 24, 59, 300)]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "the"),
    (None, generate_prose(20, 907)),
    ITEMS[2],
]


def shingles(text):
    words = re.findall(
        rf"[^ \t-\r{re.escape(string.punctuation)}]+", (text or "").lower()
    )
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_overlaps(docs, items):
    docs, items = (
        [(key, shingles(text)) for key, text in rows] for rows in (docs, items)
    )
    return Counter(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item and 5 * len(item & doc) >= 4 * len(item)
    )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def planted():
    """Embed intact, truncated, edited or split benchmark items in documents of varying length."""
    rng, rows = random.Random(0), []
    for doc_id in range(240):
        words = rng.choice(ITEMS)[1].split()
        words = words[: len(words) - rng.choice([0, 1, 2, len(words) // 5])]
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = generate_prose(
                rng.choice([1, 400]), 5000 + doc_id
            )
        padding = generate_prose(rng.choice([0, 30, 3000]), 1000 + doc_id)
        rows.append((doc_id, f"{padding}\n{' '.join(words)} {padding[:90]}"))
    uppercase_doc = (500, ITEMS[3][1].upper().replace(" ", ",\n"))
    return [
        *rows,
        uppercase_doc,
        (501, f"{generate_prose(50_000, 1)} {ITEMS[0][1]}"),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1500])
def test_find_contamination_matches_brute_force(
    spark, planted, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [*ITEMS, *EDGE_CASE_ITEMS]
    matches = find_contamination(
        documents(spark, planted), benchmark(spark, items)
    ).collect()
    assert Counter(map(tuple, matches)) == brute_force_overlaps(planted, items)
    assert {500, 501, None} < {row.doc_id for row in matches}
    assert min(row.containment for row in matches) == 0.8


def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, tiny_tasks):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (905, ITEMS[4][1])])
    )
    clean_rows = decontaminate(docs_df, benchmark(spark, ITEMS)).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert all(map(has_its_extra_columns, clean_rows))


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert decontaminate(documents(spark, ITEMS), benchmark(spark, [])).count() == len(
        ITEMS
    )


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_overlaps(
        docs, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert (
        expected
        and Counter(contaminated_documents(spark, sample_dir).collect()) == expected
    )
