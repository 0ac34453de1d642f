import math
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.packing_plan import (
    best_fit_decreasing,
    solve_fractional_plan,
    plan_sequences,
)
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokenizing import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.llm.test_token_files import reference_token_ids


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, "byte_bpe_50k.json", 0)


def count_planned_pieces(plan):
    counts_by_length = Counter()
    for pattern, sequence_count in plan.items():
        for length in pattern:
            counts_by_length[length] += sequence_count
    return counts_by_length


def expected_pieces(vocabulary, docs, capacity):
    pieces = Counter()
    for doc_id, text in docs:
        token_ids = np.array(reference_token_ids(vocabulary, text), "<u4")
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(token_ids), 0, -capacity)[::-1]])
        ):
            pieces[
                doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end])
            ] += 1
    return pieces


def assert_packed(rows, vocabulary, docs, capacity):
    actual = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    assert actual == expected_pieces(vocabulary, docs, capacity)
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for index, (sequence_id, pieces) in enumerate(
        groupby(sorted_rows, lambda row: row.sequence_id)
    ):
        token_count = 0
        for piece in pieces:
            assert piece.offset == token_count
            token_count += piece.length
        assert sequence_id == index and token_count <= capacity


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly(demand):
    plan = plan_sequences(demand, 50)
    assert count_planned_pieces(plan) == demand and all(
        sum(pattern) <= 50 for pattern in plan
    )
    assert count_planned_pieces(solve_fractional_plan(demand, 50)) == pytest.approx(
        demand
    )


def test_linear_program_improves_on_best_fit_worst_case():
    demand = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert sum(best_fit_decreasing({}, demand, 1000).values()) == 11_000
    assert sum(plan_sequences(demand, 1000).values()) == 9000


def test_plan_is_near_optimal_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(5, 0.5, 100_000).astype(int) % 512 + 1
    demand = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        sum(plan_sequences(demand, 512).values()) < 1.001 * lengths.sum() * 10**5 / 512
    )


def test_packs_edge_case_documents_without_losing_tokens(spark, vocabulary):
    docs = [*EDGE_CASE_DOCUMENTS, *[(7, "a" + " a" * 62)] * 200, (8, "a" + " a" * 63)]
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, docs)), vocabulary, 64
    )
    rows = pieces_df.collect()
    assert_packed(rows, vocabulary, docs, 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 64).collect() == []


def test_report_is_within_one_sequence_of_lower_bound(spark, sample_dir, vocabulary):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    rows = packed_pieces(spark, sample_dir).collect()
    assert_packed(rows, vocabulary, docs, 2048)
    lower_bound = math.ceil(sum(row.length for row in rows) / 2048)
    assert len({row.sequence_id for row in rows}) <= lower_bound + 1
