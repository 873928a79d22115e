"""Vectorised Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

A 64-bit word has a selector in its top four bits, which says how many values share the other 60.
A value of 2**59 or more is escaped: its word holds the flag 2**59 and an escape table index.
No word crosses a block boundary, so any block can be decoded independently from its word offset.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
ESCAPE = np.uint64(1 << 59)
DEFAULT_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class PackedBlocks:
    """Encoded values in blocks of `block_size`. Block `i` starts at word `block_offsets[i]`."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray
    block_size: int

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the values in `[start, stop)`, decoding only the blocks that contain them."""
        start_block = start // self.block_size
        stop_block = -(-stop // self.block_size)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[stop_block]
        ]
        selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
        value_offsets = sizes_to_offsets(COUNTS[selectors])
        values = np.zeros(value_offsets[-1], np.uint64)
        for count, width, word_indices in _group_by_selector(selectors):
            payloads = words[word_indices]
            value_starts = value_offsets[word_indices]
            for slot in range(count):
                values[value_starts + slot] = (payloads >> (slot * width)) & (
                    (1 << width) - 1
                )
        if len(self.escapes):
            is_escaped = values >= ESCAPE
            values[is_escaped] = self.escapes[values[is_escaped] - ESCAPE]
        base_offset = start_block * self.block_size
        return values[start - base_offset : stop - base_offset]


def pack(values: np.ndarray, block_size: int = DEFAULT_BLOCK_SIZE) -> PackedBlocks:
    """Encode `values`, packing as many as fit into each word. Negatives are cast to uint64."""
    values = values.astype(np.uint64)
    escaped_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escaped_indices]
    values[escaped_indices] = ESCAPE + np.arange(len(escaped_indices), dtype=np.uint64)
    densest_selectors = _find_densest_selectors(values, block_size)
    starts = _find_word_starts(densest_selectors, block_size)
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for count, width, word_indices in _group_by_selector(selectors):
        payloads = words[word_indices]
        value_starts = starts[word_indices]
        for slot in range(count):
            payloads |= values[value_starts + slot] << (slot * width)
        words[word_indices] = payloads
    block_starts = np.arange(0, len(values) + block_size, block_size)
    return PackedBlocks(
        words, np.searchsorted(starts, block_starts), escapes, block_size
    )


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Return the count, width and word indices of each selector in use with a non-zero width."""
    return [
        (
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
            np.flatnonzero(selectors == selector),
        )
        for selector in np.flatnonzero(np.bincount(selectors))
        if WIDTHS[selector]
    ]


def _find_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, find the selector that packs the most values within the block."""
    padded = np.full(-(-len(values) // block_size) * block_size, 255, np.uint8)
    padded[: len(values)] = np.frexp(values.view(np.int64))[1]
    bit_widths = padded.reshape(-1, block_size)
    selectors = np.full(bit_widths.shape, len(COUNTS) - 1, np.uint8)
    # `max_widths` is a sliding maximum over `window_size` values. Each count is at most twice the
    # previous one, so two windows always cover the next.
    max_widths, window_size = bit_widths, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        step = count - window_size
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        window_size = count
        fits = max_widths <= width
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), block_size)
    ends = np.minimum(cursors + block_size, len(selectors))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_word_start)
