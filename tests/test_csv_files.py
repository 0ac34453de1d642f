"""Test whole-file and split reads of source CSV files against Python's sequential CSV reader."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.sizing import SMALL_GROUP_SETTING
from tallyhouse.sources.csv_files import RECORD_ORDER, MalformedCsvError, read_csv
from tests.tables import write_files


@pytest.fixture
def splitting(spark):
    """Return a Spark session that limits each input split or block to a few lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 900)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(SMALL_GROUP_SETTING, 7)
    return session


@pytest.fixture(params=["spark", "splitting"])
def either_session(request):
    return request.getfixturevalue(request.param)


def read_ordered_cells(session, path: str) -> list[list[str]]:
    df = read_csv(session, path).rows.orderBy(*RECORD_ORDER).drop(*RECORD_ORDER)
    return [[cell or "" for cell in row] for row in df.collect()]


def test_reads_multiline_records_across_splits(either_session, tmp_path):
    # Synthetic cells whose lines preserve, toggle or force the parser's in-quotes state.
    cells = [
        "",
        "7",
        " é ",
        '"1,000"',
        '5" pipe',
        '"a\nb"',
        '"\n"',
        '"x\n\n,""y"",\nz"',
        '""""',
    ]
    cells += ['",\n,"', '"\n""\n"', '"a\rb"', '"\n1,2,3\n"', "#"]
    rng = random.Random(11)
    files = {
        f"{name}.csv": "a,b,c"
        + "".join(f"\n{','.join(rng.choices(cells, k=3))}" for _ in rows)
        for name, rows in {"first": range(400), "none": [], "second": range(30)}.items()
    }
    expected = [
        row for text in files.values() for row in [*csv.reader(io.StringIO(text))][1:]
    ]
    assert read_ordered_cells(either_session, write_files(tmp_path, files)) == expected


def test_reads_spreadsheet_export_with_bom_blank_lines_and_ragged_rows(
    either_session, tmp_path
):
    files = {"a.csv": '\ufeffid,,name\r\n1,,"A\nB"\r\n\r\n2\r\n3,,C,extra\r\n'}
    path = f"{write_files(tmp_path, files)}/a.csv"
    assert read_csv(either_session, path).headings[::2] == ["id", "name"]
    expected = [["1", "", "A\nB"], ["2", "", ""], ["3", "", "C"]]
    assert read_ordered_cells(either_session, path) == expected


def test_rejects_files_with_mismatched_headers(either_session, tmp_path):
    input_dir = write_files(tmp_path, {"1.csv": "a,b\n1,2", "2.csv": "b,a\n2,1"})
    with pytest.raises(Exception, match="header"):
        read_ordered_cells(either_session, input_dir)


def test_large_file_is_split_across_partitions(splitting, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "a,b" + '\n1,"x\ny"\n2,z' * 500})
    partition_sizes = (
        read_csv(splitting, input_dir)
        .rows.groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 1000
    assert max(size for _, size in partition_sizes) < 250


@pytest.mark.parametrize("rest", ["", "\n5,6" * 30, '\n5,6\n7,"eight"\n9,"ten"'])
def test_unclosed_quote_error_includes_file_and_line(either_session, tmp_path, rest):
    input_dir = write_files(tmp_path, {"a.csv": f'a,b\n1,"x\ny"\n3,"four{rest}'})
    with pytest.raises(MalformedCsvError, match="line 4 of a.csv"):
        read_csv(either_session, input_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("cell", ["x, y", "x\ny"])
def test_all_line_endings_produce_same_rows(splitting, tmp_path, line_end, cell):
    text = "a,b\n" + "".join(f'{n},"{cell}"\n \n' for n in range(200))
    input_dir = write_files(tmp_path, {"a.csv": text.replace("\n", line_end)})
    assert read_ordered_cells(splitting, input_dir) == [
        [str(n), cell] for n in range(200)
    ]


def test_rejects_mixed_line_endings_with_multiline_cells(spark, tmp_path):
    with pytest.raises(MalformedCsvError, match="line 4 of a.csv"):
        read_csv(spark, write_files(tmp_path, {"a.csv": 'a,b\n1,"x\ny"\n2,3\r4,5'}))
