"""Archiving web pages as WARC records with payload deduplication."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    inline,
    length,
    lit,
    lpad,
    nullif,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.tables import materialize, text_bytes
from tallyhouse.llm.warc import CHUNK_BYTES, write_chunks
from tallyhouse.operators.frames import named
from tallyhouse.operators.lookups import Lookup

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_shared_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads of at least ``least_shared_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response record, and the others, including duplicates of that row,
    become revisit records that refer to it. A null ``page_id`` sorts lowest and is omitted from
    the record. A null ``html`` becomes an empty payload, and a null ``url`` becomes
    ``about:blank``. Other columns are ignored, and empty input gives a folder with no archives.
    Records are timestamped with ``captured_at``, which defaults to the current time.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs a byte")
    records = _prepare_records(pages)
    original = F.max(struct("page_id", "record_id", "uri")).alias("original")
    dedup_candidates = records.filter(col("size") >= least_shared_bytes)
    groups = dedup_candidates.groupBy("content").agg(
        original, count("*").alias("copies")
    )
    originals = Lookup.of(groups.filter("copies > 1").drop("copies"))

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    flagged = originals.joined_to(records, ["content"], "left").withColumn(
        "is_revisit", is_revisit
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = when(col("is_revisit"), lit(b"")).otherwise(col("payload"))
    with_headers = flagged.select(
        "record_id", _record_header(date).alias("head"), payload.alias("payload")
    )
    write_chunks(_split_into_chunks(with_headers, chunk_bytes), folder)


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of ``warc.read_chunks``.

    Each row has ``page_id``, ``url``, ``record_type``, ``record_id``, the ``payload_bytes`` and
    ``payload_digest`` of the payload as read, and ``is_intact`` (whether that digest matches the
    header). A revisit inherits the payload columns of its response, whose ``page_id`` is given in
    ``refers_to``; these are null if the response is missing from ``chunks``.
    """
    headers = col("headers")
    header_cols = {
        "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "stated_digest": substring_index(headers["warc-payload-digest"], ":", -1),
        "response_id": headers["warc-refers-to"],
    }
    payload_cols = ["payload_bytes", "payload_digest"]
    records = materialize(
        chunks.filter("is_last").select("record_id", *payload_cols, *named(header_cols))
    ).rows
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)

    targets = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    referenced = targets.join(revisits.select("response_id").distinct(), "response_id")
    lookup = Lookup.of(referenced.dropDuplicates(["response_id"]))
    resolved = lookup.joined_to(revisits, ["response_id"], "left")
    is_intact = (col("stated_digest") == col("payload_digest")).alias("is_intact")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        "record_id",
        is_intact,
    )


def _prepare_records(pages: DataFrame) -> DataFrame:
    """Compute digests and record ids, materializing them so the ids are stable across retries."""
    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = text_bytes("html")
    columns = {
        "page_id": col("page_id").cast("long"),
        "record_id": format_string("<urn:uuid:%s>", expr("uuid()")),
        "uri": uri,
        "payload": payload,
        "size": length(payload),
        "sha1": sha1(payload),
        # SHA-1 collisions can be forged, so the deduplication key uses SHA-256.
        "content": unhex(sha2(payload, 256)),
    }
    return materialize(pages.select(*named(columns))).rows


def _record_header(date: str) -> Column:
    is_revisit = col("is_revisit")
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_header_block("WARC/1.1", headers), http_header).cast("binary")


def _header_block(first_line: str, headers: Mapping[str, Column]) -> Column:
    """Format a header block terminated by a blank line, skipping null headers."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    groups = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*groups), conv_alphabet, base32_alphabet)


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_index = expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}")

    def build_chunk(index: Column) -> Column:
        columns = {
            "chunk_no": index,
            "is_last": index == last_index,
            "head": when(index == 0, col("head")),
            "data": substr(
                "payload", (index * chunk_bytes + 1).cast("int"), lit(chunk_bytes)
            ),
        }
        return struct(*named(columns))

    return records.select(
        "record_id", inline(transform(sequence(lit(0), last_index), build_chunk))
    )
