"""Re-Pair compression: encode ids as a shorter symbol sequence plus rules that expand to pairs.

The original algorithm (Larsson and Moffat, "Off-line Dictionary-Based Compression", 1999) replaces
only the most frequent pair at each step. Here each pass replaces all frequent pairs at once and
resolves overlaps in favour of the more frequent pair, so a pass takes only a few array operations.
"""

from typing import NamedTuple

import numpy as np

from homefeed.llm.arrays import lengths_to_offsets, concat_ranges

# Sized so that the hash table and one batch of keys fit in the CPU cache.
_HASH_TABLE_BITS = 18
_KEYS_PER_BATCH = 2**14
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A Re-Pair grammar. Terminals (ids) are numbered first, followed by one nonterminal per rule.

    Attributes:
        alphabet: the id of each terminal symbol.
        rules: the pair of symbols that each nonterminal expands to, both numbered lower than it.
        lengths: the number of ids that each symbol expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode symbols to ids. Each distinct input symbol is expanded only once."""
        symbols = symbols.astype(np.int64)
        lengths = self.lengths.astype(np.int64)
        is_present = np.bincount(symbols, minlength=len(lengths)) > 0
        offsets = lengths_to_offsets(lengths * is_present)
        expansions = np.empty(offsets[-1], np.uint32)
        nodes = np.flatnonzero(is_present)
        positions = offsets[:-1][is_present]
        while len(nodes):
            is_terminal = nodes < len(self.alphabet)
            expansions[positions[is_terminal]] = self.alphabet[nodes[is_terminal]]
            left, right = self.rules[nodes[~is_terminal] - len(self.alphabet)].T
            nodes = np.concatenate([left, right])
            positions = positions[~is_terminal]
            positions = np.concatenate([positions, positions + lengths[left]])
        return expansions.take(concat_ranges(offsets[symbols], lengths[symbols]))


def _lookup_ranks(keys: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in ``ranked_pairs``, or ``len(ranked_pairs)`` if it is not found.

    On a hash collision, the more frequent pair keeps the slot and the other is deferred to the next
    pass.
    """
    key_bits = 8 * keys.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * (_GOLDEN_RATIO_MULTIPLIER >> (64 - key_bits))
            >> (key_bits - _HASH_TABLE_BITS)
        ).astype(np.int64)

    table = np.zeros(2**_HASH_TABLE_BITS, np.min_scalar_type(len(ranked_pairs)))
    occupied_slots, best_ranks = np.unique(
        hash_to_slots(ranked_pairs), return_index=True
    )
    table[occupied_slots] = best_ranks
    ranks = np.empty(len(keys), np.int32)
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        batch_slice = slice(start, start + _KEYS_PER_BATCH)
        candidate_ranks = table.take(hash_to_slots(keys[batch_slice]), mode="clip")
        is_miss = ranked_pairs.take(candidate_ranks, mode="clip") != keys[batch_slice]
        np.maximum(
            candidate_ranks,
            is_miss * table.dtype.type(len(ranked_pairs)),
            out=ranks[batch_slice],
        )
    return ranks


def _select_non_overlapping_pairs(ranks: np.ndarray, missing_rank: int) -> np.ndarray:
    """Return the positions of pairs that outrank both neighbours, over two greedy rounds."""
    sentinel = np.int32(2 * missing_rank)
    priority = np.pad(2 * ranks, 1, constant_values=sentinel)
    # All pairs in a run of one symbol have the same rank, so break ties by selecting alternate pairs.
    priority[::2] += 1
    current = priority[1:-1]
    selected = np.zeros(len(priority), bool)
    for _ in range(2):
        selected[1:-1] |= (
            (current < sentinel) & (current < priority[:-2]) & (current < priority[2:])
        )
        np.maximum(
            current,
            (selected[:-2] | selected[1:-1] | selected[2:]) * sentinel,
            out=current,
        )
    return np.flatnonzero(selected[1:-1])


def compress(
    ids: np.ndarray, min_count: int, min_gain: float
) -> tuple[Grammar, np.ndarray]:
    """Compress ``ids`` into a grammar and a symbol sequence, using 16-bit symbols where possible.

    A rule is created only if it replaces at least ``min_count`` pairs. Compression stops when a pass
    shortens the sequence by no more than the fraction ``min_gain``, or the symbol space is exhausted.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype(np.uint32)
    symbol_dtype, pair_dtype = (
        (np.uint16, np.uint32) if len(alphabet) <= 2**15 else (np.uint32, np.uint64)
    )
    symbol_bits = np.iinfo(symbol_dtype).bits
    symbols = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
    rules = [np.empty((0, 2), symbol_dtype)]
    lengths = np.ones(len(alphabet), np.uint32)
    while True:
        keys = symbols[:-1].astype(pair_dtype) << symbol_bits | symbols[1:]
        pairs, counts = np.unique(keys, return_counts=True)
        frequent_indices = np.flatnonzero(counts >= min_count)
        sorted_indices = frequent_indices[
            np.argsort(-counts[frequent_indices], kind="stable")
        ]
        ranked_pairs = pairs[sorted_indices[: 2**symbol_bits - len(lengths)]]
        if not len(ranked_pairs):
            break
        ranks = _lookup_ranks(keys, ranked_pairs)
        positions = _select_non_overlapping_pairs(ranks, len(ranked_pairs))
        selected_ranks = ranks[positions].astype(np.int64)
        is_new_rule = (
            np.bincount(selected_ranks, minlength=len(ranked_pairs)) >= min_count
        )
        replace_mask = is_new_rule[selected_ranks]
        positions = positions[replace_mask]
        selected_ranks = selected_ranks[replace_mask]

        symbols[positions] = (len(lengths) + np.cumsum(is_new_rule) - 1).astype(
            symbol_dtype
        )[selected_ranks]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        rules.append(
            np.stack(
                [ranked_pairs[is_new_rule] >> symbol_bits, ranked_pairs[is_new_rule]],
                axis=1,
            ).astype(symbol_dtype)
        )
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        if len(positions) <= min_gain * len(keep_mask):
            break
    return Grammar(alphabet, np.concatenate(rules), lengths), symbols
