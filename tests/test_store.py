import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.plans.housekeeping import list_unreferenced_folders
from tallyhouse.schemas import Table
from tallyhouse.session import (
    create_scratch_dir,
    run_concurrently,
    ensure_checkpoint_dir,
)
from tallyhouse.sources.store import ConcurrentCommitError, TableStore
from tallyhouse.sources.warehouse import Warehouse

PAIRS = Table("pairs", ["k"], {"k": "int", "v": "string"}, part_by="k DIV 10")


def test_staged_tables_are_committed_atomically(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    staged = [store.stage("a", spark.range(2)), store.stage("b", spark.range(3))]
    assert store.reopened().committed_names() == []
    store.commit(*staged, notes={"run": 1})
    reader = store.reopened()
    assert (reader.read("a").count(), reader.read("b").count(), reader.notes) == (
        2,
        3,
        {"run": 1},
    )


def test_reopened_store_reads_latest_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for number in range(18):
        store.commit(notes={"number": number})
        assert store.reopened().notes == {"number": number}
    min((tmp_path / "_commits").glob("0*.json")).unlink()
    assert store.reopened().notes == {"number": 17}


def test_commit_log_is_split_into_folders_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.COMMITS_PER_FOLDER", 4)
    store = TableStore(spark, tmp_path)
    for number in range(1, 12):
        stale_store = store.reopened()
        store.commit(notes={"number": number})
        assert store.reopened().notes == {"number": number}
        with pytest.raises(ConcurrentCommitError):
            stale_store.commit()
    assert sorted(
        Counter(file.parent for file in tmp_path.rglob("*.json")).values()
    ) == [3, 4, 4]

    # Simulate a writer that crashed during the next commit and left an empty folder.
    (tmp_path / "_commits/later/000000000012").mkdir()
    assert store.reopened().notes == {"number": 11}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("a", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('x')) id"
    )
    with pytest.raises(PySparkException):
        store.write("a", failing_df)
    assert store.reopened().read("a").count() == 2


def test_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("a", spark.range(2))
    snapshot_df = store.read("a")
    store.write("a", snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), store.read("a").count()) == (2, 4)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.write("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        second_writer.write("a", spark.range(5))
    assert first_writer.reopened().read("a").count() == 1


def test_copied_store_reads_from_new_location(spark, tmp_path):
    TableStore(spark, tmp_path / "here").write("a", spark.range(2))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    files = TableStore(spark, tmp_path / "there").read("a").inputFiles()
    assert files and all("/there/" in file for file in files)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pairs"):
        Warehouse(spark, tmp_path).table(PAIRS)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        " x\t",
        '"q"',
        'a\\"b',
        "\\",
        "#c",
        "a,b",
        "é₹",
        "",
        " ",
        None,
    ]
    rows = [(text, index) for index, text in enumerate(texts)]
    store = TableStore(spark, tmp_path)
    store.write("texts", dataframe_from_rows(spark, rows, "v string, k int"), "csv")
    assert set(store.read("texts").collect()) == set(rows)


def upsert_and_list_files(warehouse: Warehouse, *rows: tuple) -> set[str]:
    warehouse.commit(
        warehouse.stage_patch(
            PAIRS, dataframe_from_rows(warehouse.spark, rows, PAIRS.ddl)
        )
    )
    return set(warehouse.reopened().table(PAIRS).inputFiles())


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space %")
    files_before = upsert_and_list_files(
        warehouse, (1, "a"), (2, "b"), (13, "c"), (14, "d")
    )
    files_after = upsert_and_list_files(warehouse, (13, None), (25, "e"))
    rows = sorted(warehouse.reopened().table(PAIRS).collect())
    assert rows == [(1, "a"), (2, "b"), (13, None), (14, "d"), (25, "e")]
    assert (
        len(files_before & files_after) == 1
        and warehouse.reopened().version(PAIRS.name).row_count == 5
    )
    assert [
        Path(path).name for path in list_unreferenced_folders(spark, warehouse.folder)
    ] == ["part=1"]
    assert upsert_and_list_files(warehouse) == files_after


def test_repeated_upserts_keep_partition_compacted(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert [len(upsert_and_list_files(warehouse, (key, "v"))) for key in (3, 1, 2)] == [
        1,
        1,
        1,
    ]
    assert len(warehouse.version(PAIRS.name).paths) == 1
    assert [row.k for row in warehouse.reopened().table(PAIRS).collect()] == [1, 2, 3]
    assert len(list_unreferenced_folders(spark, tmp_path)) == 2


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert (
        Path(ensure_checkpoint_dir(spark)).name
        == Path(create_scratch_dir(spark)).parent.name
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("named", [{}, {"spark.checkpoint.dir": "hdfs:///scratch"}])
def test_local_mode_uses_configured_or_temporary_checkpoint_dir(named):
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    checkpoint_dir = ensure_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf=named)
    )
    assert recorded_dirs == [checkpoint_dir]
    assert checkpoint_dir in named.values() or Path(checkpoint_dir).is_dir()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
