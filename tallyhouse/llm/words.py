"""Word splitting and hashing of sliding word windows (n-grams) over a batch of texts."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tasks import offsets

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Windows(NamedTuple):
    """Parallel arrays of each window's hash, text index and first word position, in text order."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray


def hashed_windows(texts: Iterable[Sequence[bytes]], width: int) -> Windows:
    """Hash every window of ``width`` words in pre-split texts. Shorter texts yield no windows."""
    hashes_by_text = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in texts
    ]
    word_hashes = np.concatenate([*hashes_by_text, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(word_hashes) - width, np.uint64)
    for shift in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + len(hashes)]

    lengths = np.array([len(text_hashes) for text_hashes in hashes_by_text], np.int64)
    window_counts = np.maximum(lengths - width + 1, 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    positions = np.arange(len(text_indices)) - offsets(window_counts)[text_indices]
    return Windows(
        hashes[offsets(lengths)[text_indices] + positions], text_indices, positions
    )
