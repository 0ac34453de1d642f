"""Encode full texts as token ids using a ``tokenizers`` vocabulary file.

Word-level tokenizers never merge across the start of a word, and words repeat heavily in a corpus.
Texts are therefore split into words, the library encodes each distinct word once, and Arrow
gathers the ids. The output is identical to encoding the full text, but several times faster.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import to_binary_array, offsets
from tallyhouse.sources.files import SharedPath

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 96 << 20
MAX_CACHED_CHUNKS = 1000
ENCODE_BATCH_SIZE = 10_000

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,!?;:"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_IS_WORD_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's  a test,\n\nof 12,5 \tWORDS.\nÉté:  (ΟΔΟΣ)!' \u00a0 x?s; http://a.b/c... end \n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token id.

    With ``specials_as_text``, special tokens that appear in the input are encoded as plain text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
        return cls((SharedPath(spark, folder) / name).read_text(), end_id)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text counts."""
        ids, bounds = _get_encoder(self.definition, self.specials_as_text).encode(texts)
        terminated_ids = np.insert(ids, bounds[1:], self.end_id)
        pa.default_memory_pool().release_unused()
        return terminated_ids.astype(TOKEN_ID_DTYPE, copy=False), np.diff(bounds) + 1


class _WordEncoder:
    """Tokenizer wrapper with a bounded cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace before a special token is encoded as trailing whitespace, so do not split it.
        self._opens_word = _IS_WORD_START & ~np.isin(
            _BYTES, [token.encode()[0] for token in added_tokens]
        )
        # Tokenizers that use context across words (e.g. by marking the start of each text)
        # fail this check and fall back to encoding full texts.
        probe = pa.array(
            ["\n\n".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()]
        )
        self._cuts_words = True
        word_level_ids, _ = self.encode(probe)
        self._cuts_words = (
            word_level_ids.tolist() == self._encode_each(probe)[0].as_py()
        )

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_bounds = offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._cuts_words:
            candidates = _word_boundaries(data, self._opens_word)
            # Skip candidates at a text's last byte, where the lookahead reads into the next text.
            is_boundary[candidates[~is_boundary[candidates + 1]]] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(to_binary_array(data, word_bounds))
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return ids.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        """Look up the token ids of each word, encoding and caching any misses.

        The cache grows by appending chunks and is only scanned, so it is never copied.
        """
        cache_bytes = self._words.nbytes + self._ids.nbytes
        if cache_bytes > REMEMBERED_BYTES or self._ids.num_chunks > MAX_CACHED_CHUNKS:
            self._forget()
        match_indices = pc.index_in(self._words, distinct_words)
        hits = match_indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(match_indices.is_valid())

        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        batches = [
            new_words[start:][:ENCODE_BATCH_SIZE]
            for start in range(0, len(misses), ENCODE_BATCH_SIZE)
        ]
        new_ids = list(map(self._encode_each, batches))
        self._words = pa.chunked_array([*self._words.chunks, *batches], pa.binary())
        self._ids = pa.chunked_array([*self._ids.chunks, *new_ids], _ID_LIST_TYPE)

        combined_ids = pa.chunked_array(
            [*cached_ids.chunks, *new_ids], _ID_LIST_TYPE
        ).combine_chunks()
        return combined_ids.take(np.argsort(np.append(hits, misses)))

    def _encode_each(self, texts: pa.BinaryArray) -> pa.ListArray:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.chunked_array([], pa.binary()), pa.chunked_array(
            [], _ID_LIST_TYPE
        )


def _word_boundaries(data: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the last space before each word and of punctuation after a letter."""
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data[positions - 1]
    byte = data[positions]
    next_byte = data[positions + 1]
    return positions[
        _IS_SPACE[byte] & is_word_start[next_byte]
        | _IS_LETTER[prev_byte] & _IS_PUNCTUATION[byte]
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> _WordEncoder:
    """Return this Python worker's cached encoder, single-threaded to use only its task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return _WordEncoder(tokenizer)
