"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.page_archives import archive_pages, list_captures
from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.warc import read_chunks, regroup_by_record, write_chunks
from tallyhouse.operators.frames import dataframe_from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_prose, with_clashing_columns

LONG_HTML = f"<p>é{generate_prose(100_000, 1)}</p>"
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\x00"
PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", "<p>same</p>")
        for page_id in (1, 3, 2, 3, None)
    ),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/x y\r\nWARC-Type: revisit", FORGED_WARC_RECORD),
    (7, "http://a.example/é", LONG_HTML),
    (-8, "http://b.example/", LONG_HTML),
]
THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nNote: one\r\n two\r\n"
    b"Note: three\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
    b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
)


def create_pages_df(spark, rows):
    df = dataframe_from_rows(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(df.repartition(3))


def get_length_and_digest(payload: bytes):
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("chunk_bytes", [5000, 10**7])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, tiny_tasks, chunk_bytes
):
    archive_pages(create_pages_df(spark, PAGES), str(tmp_path), chunk_bytes=chunk_bytes)
    captures = list_captures(read_chunks(spark, str(tmp_path))).collect()
    short_meta = get_length_and_digest(b"<p>same</p>")
    empty_meta = get_length_and_digest(b"")
    long_meta = get_length_and_digest(LONG_HTML.encode())
    expected = [
        *((page_id, *short_meta, "revisit", 3) for page_id in (1, 2, 3, None)),
        (3, *short_meta, "response", None),
        (4, *empty_meta, "revisit", 5),
        (5, *empty_meta, "response", None),
        (6, *get_length_and_digest(FORGED_WARC_RECORD.encode()), "response", None),
        (7, *long_meta, "response", None),
        (-8, *long_meta, "revisit", 7),
    ]
    assert_same_rows([row[:5] for row in captures], expected)
    assert all(row.is_intact for row in captures)
    assert len({row.record_id for row in captures}) == len(PAGES)


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    archive_pages(create_pages_df(spark, PAGES), str(tmp_path), least_shared_bytes=100)
    revisits_df = list_captures(read_chunks(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    assert [row.page_id for row in revisits_df.collect()] == [-8]


def test_record_is_single_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = create_pages_df(spark, [(1, "http://a.example/", "héllo")])
    archive_pages(
        pages_df, str(tmp_path), datetime(2025, 6, 1, tzinfo=UTC), chunk_bytes=2
    )
    (path,) = tmp_path.glob("*.warc.gz")
    header_bytes, block = zlib.decompress(path.read_bytes(), wbits=31).split(
        b"\r\n\r\n", 1
    )
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and headers["WARC-Date"] == "2025-06-01T00:00:00Z"
    assert (
        headers["WARC-Payload-Digest"]
        == f"sha1:{get_length_and_digest('héllo'.encode())[1]}"
    )
    assert len(block) == int(headers["Content-Length"]) + 4
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        "\r\n\r\nhéllo\r\n\r\n".encode()
    )


def test_chunks_respect_size_limit_have_cumulative_digests_and_round_trip(
    spark, tmp_path
):
    source_dir = str(tmp_path / "first")
    copy_dir = str(tmp_path / "second")
    archive_pages(create_pages_df(spark, PAGES), source_dir)
    chunks_df = read_chunks(spark, source_dir, chunk_bytes=100_000)
    write_chunks(regroup_by_record(chunks_df.repartition(5)), copy_dir)
    assert_same_rows(
        *(
            list_captures(read_chunks(spark, path)).collect()
            for path in (source_dir, copy_dir)
        )
    )

    payload = b""
    for chunk in (
        chunks_df.filter("headers['page-id'] = '7'").orderBy("chunk_no").collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 100_000 and chunk.is_last == (
            payload == LONG_HTML.encode()
        )
        assert (chunk.payload_bytes, chunk.payload_digest) == get_length_and_digest(
            payload
        )
    assert payload == LONG_HTML.encode()
    with pytest.raises(PythonException, match="incomplete"):
        write_chunks(chunks_df.filter("chunk_no != 2"), str(tmp_path / "third"))


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    (tmp_path / "crawl 1%").mkdir()
    (tmp_path / "crawl 1%" / "plain.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_ARCHIVE))
    chunks_df = read_chunks(spark, str(tmp_path))
    actual = [
        (row.record_id, row.data, row.headers.get("note"))
        for row in chunks_df.collect()
    ]
    assert_same_rows(
        actual, [("<a>", b"info", "one two, three"), ("<b>", b"hi", None)] * 2
    )
    assert [row.is_intact for row in list_captures(chunks_df).collect()] == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_ARCHIVE[:-5], THIRD_PARTY_ARCHIVE[:60], b"not a record"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc is damaged"):
        read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path))
    assert list_captures(read_chunks(spark, str(tmp_path))).collect() == []


def test_archived_pages_reports_length_and_digest_for_every_page(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, *get_length_and_digest(page.html.encode())) for page in pages
    ]
    assert_same_rows(
        [row[:3] for row in archived_pages(spark, sample_dir).collect()], expected
    )
