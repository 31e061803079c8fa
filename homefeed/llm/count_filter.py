"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantised to its bit length, called its *level*. A key of level 3 is inserted as the
three members (key, 1), (key, 2) and (key, 3), and looked up by probing successive levels until one
misses. Levels are never underestimated, and each level of overestimation requires another false
positive. All of a member's bits are in one 64-bit cell, so a probe is a single memory access.
"""

from itertools import count

import numpy as np

from homefeed.llm.arrays import splitmix64

_BITS_PER_KEY = 5
_MAX_LEVEL = 63
# Estimated count for each level: the midpoint of the level's range.
_COUNT_ESTIMATES = np.array(
    [0, *((3 * 2**level - 1) / 2 for level in range(_MAX_LEVEL))]
)


def _hash_to_cells(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the cell index and bitmask of each (key, level) in a filter of ``sizes`` cells."""
    hashes = splitmix64(keys + (level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_KEY):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (hashes >> 33).view(np.int64) * sizes >> 31, masks


def build(keys: np.ndarray, counts: np.ndarray, bits_per_member: int) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, and return its cells."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(int(levels.sum()) * bits_per_member // 64 + 1, np.uint64)
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            return cells
        np.bitwise_or.at(cells, *_hash_to_cells(keys, level, len(cells)))


def probe(
    cells: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level.

    ``cells`` holds several concatenated filters; ``starts`` and ``sizes`` locate each key's filter.
    """
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        cell_indices, masks = _hash_to_cells(keys[active], level, sizes[active])
        active = active[cells[starts[active] + cell_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert levels to estimated counts."""
    return _COUNT_ESTIMATES[levels]
