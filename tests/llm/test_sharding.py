import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    has_its_extra_columns,
    uses_python_udf,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, shard_count):
    base_size, remainder = divmod(len(rows), shard_count)
    expected = [
        (s, slot)
        for s in range(shard_count)
        for slot in range(base_size + (s < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("sizes", [[5, 0, 12, 1], [3 * 10**10, 7, 10**10], [1], []])
def test_communication_matrix_has_exact_marginals(sizes):
    matrix = communication_matrix(sizes, 7, np.random.default_rng(0))
    shard_sizes = matrix.sum(axis=0)
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == sizes
    assert shard_sizes.max() - shard_sizes.min() <= 1


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    histogram = Counter(communication_matrix([3, 5], 2, rng)[0, 0] for _ in range(7000))
    assert [histogram[count] for count in range(4)] == pytest.approx(
        [500, 3000, 3000, 500], rel=0.12
    )


def test_sharding_preserves_edge_case_rows_and_columns(spark):
    sharded_df = shuffle_into_shards(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), 4
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 4)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert all(map(has_its_extra_columns, rows)) and not uses_python_udf(sharded_df)


@pytest.mark.parametrize("count", [0, 3, 500])
def test_distributes_duplicate_rows_evenly(spark, count):
    docs_df = documents(spark, [(1, "same")] * count).selectExpr(
        "*", "'stale' AS shard"
    )
    sharded_rows = shuffle_into_shards(docs_df, 16).collect()
    assert len(sharded_rows) == count
    assert_balanced_and_contiguous(sharded_rows, 16)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def get_assignments(seed):
        rows = shuffle_into_shards(
            spark.range(8000, numPartitions=5), 4, seed
        ).collect()
        return np.array(sorted(rows))

    assignments = get_assignments(1)
    ids, shards, slots = assignments.T
    bin_counts = Counter(zip(ids // 400, shards, slots // 500, strict=True))
    assert len(bin_counts) == 320
    assert 200 < sum((count - 25) ** 2 / 25 for count in bin_counts.values()) < 380
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(0.25, abs=0.02)
    assert (get_assignments(1) == assignments).all() and (
        get_assignments(2) != assignments
    ).any()


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    write_shards(spark.range(50), str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 3
    )


def test_report_includes_size_and_checksum_per_document(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    rows = document_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    actual = {row.doc_id: (row["size"], row.text_crc32) for row in rows}
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
