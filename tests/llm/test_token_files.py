import json
import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import simple8b, tokenizing
from tallyhouse.llm.queries import stored_token_ids
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r.,!?;:'aZ7é漢😀Σ\u00a0\u2003\u3000\u0085\u0301\x1c",
    *("  ", "\n\n", "'s", "'ll", "word", "...", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@cache
def definition(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


@cache
def library(text: str) -> Tokenizer:
    return Tokenizer.from_str(text)


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    encoding = library(vocabulary.definition).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]


def assert_matches_reference_tokenizer(vocabulary, texts):
    ids, lengths = vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == [
        *map(len, expected)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=TEXTS)
@example(texts=["\n\n", ".", "\n\n<|endoftext|>", "a  <|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_tokenizer(Vocabulary(definition(name), 2), texts)


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    vocabulary = Vocabulary(definition("word_bpe_49k.json"), 2)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(
            vocabulary, [generate_prose(80, seed), "", generate_prose(5, 1)]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(definition("byte_bpe_50k.json"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Vocabulary(json.dumps(tokenizer_config), 0), ["One, two.\nThree!"]
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    text = pa.array([b"a <|endoftext|>"])
    for as_text in (False, True):
        ids, _ = Vocabulary(definition("byte_bpe_50k.json"), 0, as_text).encode(text)
        assert (50256 in ids) != as_text


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_into_one_word(selector):
    count = simple8b.COUNTS[selector]
    width = min(simple8b.WIDTHS[selector], 32)
    values = np.full(count, 2**width - 1, np.uint32)
    words, _ = simple8b.pack(values, np.array([0, count]))
    assert (words >> 60).tolist() == [selector]
    assert (simple8b.unpack(words) == values).all()


def test_values_are_packed_from_least_significant_bits():
    words, _ = simple8b.encode(np.array([1, 2, 0x7FFF, 4], np.uint32))
    assert words.tolist() == [12 << 60 | 4 << 45 | 0x7FFF << 30 | 2 << 15 | 1]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=6))
def test_any_block_range_decodes_to_original_ids(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    ).astype("u4")
    words, offsets = simple8b.encode(ids)
    for first in range(len(offsets)):
        for last in range(first, len(offsets)):
            (start_word, start, _), (end_word, stop, _) = offsets[first], offsets[last]
            decoded = simple8b.decode(
                words[start_word:end_word], offsets[first : last + 1]
            )
            assert decoded.tolist() == ids[start:stop].tolist()


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = np.random.default_rng(0).integers(0, 2**15, 40_000).astype(np.uint32)
    ids[::10] += 2**15
    escaped, _ = simple8b.encode(ids)
    unescaped, _ = simple8b.pack(ids, np.arange(0, 40_001, 1000))
    assert len(escaped) < len(unescaped)


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", 2)
    output_dir = tmp_path / "my 100% ids"
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    write_token_files(docs_df, vocabulary, str(output_dir))
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows]
    expected = [
        (doc_id, tuple(reference_token_ids(vocabulary, text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(actual) == Counter(expected)
    non_null_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_token_files_support_random_access_and_unlisted_files_are_ignored(
    spark, tmp_path
):
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", 2)
    text = generate_prose(2000, 1)
    write_token_files(documents(spark, [(1, text)]), vocabulary, str(tmp_path))
    (path,) = tmp_path.glob("*.s8b")
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    expected = reference_token_ids(vocabulary, text)
    for start, stop in [
        (0, 0),
        (0, 1),
        (1023, 1025),
        (1024, 2048),
        (3000, len(expected)),
    ]:
        assert token_file.ids(start, stop).tolist() == expected[start:stop]

    (tmp_path / "part-000000-999.s8b").write_bytes(path.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-5]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), vocabulary, str(tmp_path))


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_rows_are_distributed_across_files(
    spark, tmp_path, uncoalesced, doc_id
):
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", 2)
    write_token_files(
        documents(spark, [(doc_id, "same")] * 400, 4), vocabulary, str(tmp_path)
    )
    files = [
        TokenFile(pa.BufferReader(path.read_bytes())) for path in tmp_path.glob("*.s8b")
    ]
    doc_counts = [len(file.doc_ids) for file in files]
    assert sum(doc_counts) == 400 and max(doc_counts) < 150


def test_empty_input_produces_no_token_rows(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", 2)
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_match_reference_tokenizer_across_files(
    spark, sample_dir, uncoalesced
):
    vocabulary = Vocabulary(definition("word_bpe_49k.json"), 2)
    start = 0
    expected = []
    for doc in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(reference_token_ids(vocabulary, doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == expected
