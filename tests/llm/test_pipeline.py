import pytest

import corpus_pipeline
from tallyhouse.llm.tables import read_table, materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

PASSAGE = generate_prose(60, 100)
ITEM = generate_prose(30, 101)
DOCUMENTS = {
    1: generate_prose(4000, 1),
    2: f"{generate_prose(70, 2)} {PASSAGE}",
    3: generate_prose(10, 3),
    4: generate_prose(80, 4).replace(" ", " | "),
    5: generate_prose(4000, 1).replace(" ", "\n", 1),
    6: f"{generate_prose(4000, 1)} more",
    7: f"{PASSAGE}\n{generate_prose(90, 7)}",
    8: PASSAGE,
    9: f"{generate_prose(500, 9)} {ITEM}",
}


def write_data_dir(spark, folder, rows) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*", "length(text) AS n_chars", "'old' AS n_words"
    )
    with_clashing_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = documents(spark, [(1, ITEM)]).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    data_dir = write_data_dir(
        spark, tmp_path, [*DOCUMENTS.items(), *EDGE_CASE_DOCUMENTS]
    )
    docs_df = input_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids_by_stage = []
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir)).rows
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.collect() if row.doc_id in DOCUMENTS)
        )
    assert ids_by_stage == [
        [1, 2, 5, 6, 7, 8, 9],
        [1, 2, 7, 8, 9],
        [1, 2, 7, 9],
        [1, 2, 7],
    ]

    actual = docs_df.collect()
    valid_edge_cases = {doc for doc in EDGE_CASE_DOCUMENTS if " the " in (doc[1] or "")}
    expected = {
        (1, DOCUMENTS[1]),
        (2, DOCUMENTS[2]),
        (7, generate_prose(90, 7)),
        *valid_edge_cases,
    }
    assert (
        len(actual) == len(expected)
        and {(row.doc_id, row.text) for row in actual} == expected
    )
    assert all(row.n_chars == len(row.text) and row.n_words == "old" for row in actual)
    assert pack_stage(spark, docs_df, data_dir).filter("piece = 0").count() == len(
        actual
    )


@pytest.mark.parametrize(
    "rows, packed", [([], []), ([(1, None), (2, generate_prose(50, 2))], [2])]
)
def test_handles_empty_and_minimal_input(spark, tmp_path, rows, packed):
    pieces_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))
    assert [row.doc_id for row in pieces_df.collect()] == packed


def test_preserves_non_numeric_n_chars_column(spark):
    rows = [(2, DOCUMENTS[2]), (7, DOCUMENTS[7])]
    docs_df = documents(spark, rows).selectExpr("*", "array('label') AS n_chars")
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert sorted(trimmed_df.collect()) == [
        (*rows[0], ["label"]),
        (7, generate_prose(90, 7), ["label"]),
    ]


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    data_dir = write_data_dir(spark, tmp_path, DOCUMENTS.items())
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], *failing_stages[2:]])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, data_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*failing_stages[:2], *stages[2:]])
    *filtered, packed = corpus_pipeline.run_resumably(spark, data_dir, output_dir)
    assert [table.row_count for table in filtered] == [7, 5, 4, 3]
    assert {row.doc_id for row in spark.read.parquet(*packed.paths).collect()} == {
        1,
        2,
        7,
    }
    with pytest.raises(ValueError, match="holds stages of"):
        corpus_pipeline.run_resumably(spark, f"{data_dir}/other", output_dir)
