import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import hamming_links, pigeonhole
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import dataframe_from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    generate_prose,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if components.setdefault(a, {a}) is not components.setdefault(b, {b}):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values()}


def brute_force_deduplicate(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    pairs = product(range(len(docs)), repeat=2)
    for group in find_connected_components(
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ):
        min_doc_id = min(
            (docs[i][0] for i in group if docs[i][0] is not None), default=None
        )
        yield from ((docs[i][0], fingerprints[i], min_doc_id) for i in group)


def make_clustered_fingerprints():
    """Generate a dense cluster that varies in a few bits, random walks and isolated values."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), 14)
    fingerprints = {
        centre ^ sum(1 << b for b in varying_bits if rng.random() < 0.5)
        for _ in range(150)
    }
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    return [fingerprint - 2**63 for fingerprint in fingerprints]


@pytest.mark.parametrize(
    "max_distance, crowd", [(2, 1024), (2, 6), (2, 0), (3, 6), (1, 6), (0, 6)]
)
def test_hamming_link_components_match_brute_force(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(hamming_links, "CROWD", crowd)
    fingerprints = make_clustered_fingerprints()
    checkpointed = checkpoint(
        dataframe_from_rows(spark, zip(fingerprints), "fingerprint long")
    )
    edges = hamming_links.find_hamming_links(checkpointed, max_distance).collect()
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in edges)
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(edges) == find_connected_components(close_pairs)


def test_groups_correlated_bits_together():
    random_bits = np.random.default_rng(0).integers(0, 2, (4000, 64))
    random_bits[:, 3::7] = random_bits[:, [3]]
    fingerprints = (random_bits << np.arange(64)).sum(axis=1)
    bit_groups = pigeonhole.group_correlated_bits(
        pigeonhole.bit_products(fingerprints), len(fingerprints), 3
    )
    assert sorted(sum(bit_groups, ())) == list(range(64)) and [
        *map(len, bit_groups)
    ] == [21, 21, 22]
    assert any(set(range(3, 64, 7)) <= set(bit_group) for bit_group in bit_groups)


def test_thresholds_minimize_cost_and_skip_constant_bit_group():
    fingerprints = np.random.default_rng(0).integers(0, 2**42, 5000) << 21
    bit_groups = [tuple(range(21)), tuple(range(21, 42)), tuple(range(42, 64))]
    model = pigeonhole.CostModel.of(
        bit_groups, pigeonhole.segment_counts(fingerprints, bit_groups), 2
    )
    queries = np.append(fingerprints[:20], fingerprints[0] + 12345)
    thresholds = model.thresholds(queries)
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, :-1] == -1).all() and (thresholds[:, -1] == 0).all()

    costs = np.array([model.costs(queries, bit_group) for bit_group in bit_groups])
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for query_index, query_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(3), allocation, query_index].sum()
            for allocation in valid_allocations
        )
        assert costs[
            range(3), query_thresholds + 1, query_index
        ].sum() == pytest.approx(min_cost)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *zip(range(150), range(1, 151)),
        *((1000, leaf) for leaf in range(1001, 1200)),
    ]
    edges_df = dataframe_from_rows(
        spark, [*edges, (3, 2), (2000, 2000)], "a long, b long"
    )
    labelled_nodes = connected_components(edges_df).collect()
    assert (
        len(labelled_nodes) == 351
        and len({row.component for row in labelled_nodes}) == 2
    )
    assert find_connected_components(labelled_nodes) == find_connected_components(edges)


@pytest.fixture(scope="module")
def copies():
    original = generate_prose(3000, 1)
    variants = [
        (doc_id, f"{original} {generate_prose(doc_id % 9, doc_id)}")
        for doc_id in range(10, 40)
    ]
    return [
        *variants,
        (None, original),
        (50, original.upper()),
        *[(60, "A b")] * 30,
        *EDGE_CASE_DOCUMENTS,
    ]


def test_near_duplicate_groups_match_brute_force(spark, copies):
    rows = near_duplicate_groups(
        with_clashing_columns(documents(spark, copies))
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ]
    assert_same_rows(unsigned_rows, brute_force_deduplicate(copies))
    assert len({row.fingerprint for row in rows if row.component_id == 10}) > 2


def test_deduplication_keeps_one_row_per_group(spark, copies, tiny_tasks):
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, copies))
    ).collect()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in copies]
    groups = find_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a[1], b[1]) <= 2
    )
    expected = [
        min(group, key=lambda member: (member[0] is None, member[0]))
        for group in groups
    ]
    assert_same_rows(
        [(row.doc_id, reference_fingerprint(row.text)) for row in rows], expected
    )
    assert all(map(has_its_extra_columns, rows))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force_deduplicate(docs)
    ]
    assert_same_rows(near_duplicates(spark, sample_dir).collect(), expected)
