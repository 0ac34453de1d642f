"""Vectorized Simple-8b encoding of token ids (Anh and Moffat, 2010).

The top four bits of a 64-bit word are a selector that specifies how many equal-width values fill
the other sixty, lowest bits first. Ids are encoded in word-aligned blocks, so any contiguous range
of blocks can be decoded independently.

One large id would widen every value in its word. A block therefore stores the low bits of all its
ids, followed by an *escape* for each larger id: its high bits and its distance from the previous
escape.
"""

import numpy as np

from tallyhouse.llm.tasks import offsets

WORD_DTYPE = np.dtype("<u8")
BLOCK_IDS = 1024
LOW_BITS = 15

# Indexed by selector: the number of values per word, and their bit width.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
_PAYLOAD_BITS = 60


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit ids, returning the packed words and the block offsets.

    The offsets have one row per block with the number of words, ids and escapes before it, and a
    final row with the totals.
    """
    id_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= 1 << LOW_BITS)
    escape_bounds = np.searchsorted(escaped, id_bounds)
    # A block's first escape is relative to the start of the block.
    deltas = np.minimum(np.diff(escaped, prepend=0), escaped % BLOCK_IDS)

    is_escape = _escape_mask(id_bounds, escape_bounds)
    values = np.empty(len(is_escape), np.uint32)
    values[~is_escape] = ids & ((1 << LOW_BITS) - 1)
    values[is_escape] = ((ids[escaped] >> LOW_BITS) - 1) * BLOCK_IDS + deltas
    words, word_bounds = pack(values, id_bounds + escape_bounds)
    return words, np.column_stack([word_bounds, id_bounds, escape_bounds])


def decode(words: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the ids of consecutive blocks from their words and the offset rows that bound them."""
    _, id_bounds, escape_bounds = (block_offsets - block_offsets[0]).T
    values = unpack(words)
    is_escape = _escape_mask(id_bounds, escape_bounds)
    ids = values[~is_escape]
    escapes = values[is_escape]

    delta_sums = offsets(escapes % BLOCK_IDS)
    base_offsets = np.repeat(
        (id_bounds - delta_sums[escape_bounds])[:-1], np.diff(escape_bounds)
    )
    ids[base_offsets + delta_sums[1:]] |= (escapes // BLOCK_IDS + 1) << LOW_BITS
    return ids


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values without crossing block bounds; return the words and bounds in words."""
    selectors = _densest_selectors(values, bounds)
    is_word_start = np.zeros(len(values), bool)
    # Each word's start depends on the previous word, so vectorize across blocks.
    cursors, ends = bounds[:-1], bounds[1:]
    while (unfinished := cursors < ends).any():
        cursors = cursors[unfinished]
        ends = ends[unfinished]
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(WORD_DTYPE) << _PAYLOAD_BITS
    for indices, count, width in _group_by_selector(word_selectors):
        packed = words[indices]
        starts = word_starts[indices]
        for slot in range(count):
            packed |= values[slot:][starts].astype(WORD_DTYPE) << (slot * width)
        words[indices] = packed
    return words, np.searchsorted(word_starts, bounds)


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = offsets(COUNTS[selectors])
    values = np.zeros(word_starts[-1], np.uint32)
    for indices, count, width in _group_by_selector(selectors):
        packed = words[indices]
        starts = word_starts[indices]
        for slot in range(count):
            values[slot:][starts] = (
                (packed >> (slot * width)) & ((1 << width) - 1)
            ).astype("u4")
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return word indices, count and width per selector used. Skip zero runs, which need no work."""
    used = [
        selector
        for selector in np.flatnonzero(np.bincount(selectors))
        if WIDTHS[selector]
    ]
    return [
        (np.flatnonzero(selectors == int(s)), int(COUNTS[s]), WIDTHS[s]) for s in used
    ]


def _densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, per position, the selector that packs the most values into a word starting there."""
    max_widths = np.frexp(values)[1].astype(np.uint8)
    # Mark block starts and positions past the end as too wide to fit into an earlier word.
    padded_widths = np.append(max_widths, np.full(COUNTS[0], 255, np.uint8))
    padded_widths[bounds] = 255

    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        for slot in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths, padded_widths[slot : slot + len(values)], out=max_widths
            )
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _escape_mask(id_bounds: np.ndarray, escape_bounds: np.ndarray) -> np.ndarray:
    lengths = np.column_stack([np.diff(id_bounds), np.diff(escape_bounds)])
    return np.repeat(np.tile([False, True], len(lengths)), lengths.ravel())
