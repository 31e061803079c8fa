"""Positional inverted index segments and phrase search over word windows.

A position is a word offset into the concatenation of all documents in the segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homefeed.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    split_by_weight,
    concat_ranges,
)

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# A posting packs the term id into the high bits and the position into the low bits, so the
# concatenated posting lists form one sorted array.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_CANDIDATES_AT_ONCE = 2**19


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a vocabulary, the term id at each position, and each text's offset."""
    joined = b" ".join([b"", *texts, b""]).translate(_WORD_TRANSLATION_TABLE)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    words = pack_binary(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets(len(text) + 1 for text in texts)
    )
    return (
        words.dictionary.view(pa.string()),
        words.indices.to_numpy().astype(np.int64),
        offsets,
    )


def build_postings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the term frequencies and all positions, sorted by term id and then position."""
    postings = np.sort(words << _POSITION_BITS | np.arange(len(words)))
    return np.bincount(words).astype("<u4"), (postings & _POSITION_MASK).astype("<u4")


class BenchmarkWindows(NamedTuple):
    """Sliding word windows (n-grams) extracted from benchmark items.

    Attributes:
        terms: the vocabulary of the items.
        words: one row of term ids per window. Short windows are padded with -1.
        items: the item index of each window.
    """

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray


def build_windows(texts: list[bytes], width: int) -> BenchmarkWindows:
    """Build sliding windows of ``width`` words. A shorter text with any words yields one window."""
    terms, words, offsets = split_words(texts)
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, lengths > 0)
    items = np.repeat(np.arange(len(texts)), window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)[:, None] + np.arange(width)
    in_bounds = positions < offsets[items + 1, None]
    return BenchmarkWindows(
        terms,
        np.where(in_bounds, words[positions * in_bounds], -1).astype(np.int32),
        items,
    )


def _merge_overlapping_passages(passages: np.ndarray) -> np.ndarray:
    """Merge overlapping (item, start, end) rows that belong to the same item."""
    if not len(passages):
        return passages
    items, starts, ends = passages[np.lexsort(passages.T[::-1])].T
    running_max_end = np.maximum.accumulate(items << _POSITION_BITS | ends)
    group_starts = np.flatnonzero(
        np.append(True, (items << _POSITION_BITS | starts)[1:] >= running_max_end[:-1])
    )
    return np.stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ],
        axis=1,
    )


class IndexSegment:
    """The posting lists for a subset of the documents."""

    def __init__(
        self,
        terms: pa.Array,
        counts: np.ndarray,
        positions: np.ndarray,
        doc_lengths: np.ndarray,
    ):
        self._terms = terms.cast(pa.string())
        self._counts = counts.astype(np.int64)
        self._list_offsets = lengths_to_offsets(self._counts)
        term_prefixes = np.repeat(
            np.arange(len(counts)) << _POSITION_BITS, self._counts
        )
        self._postings = np.append(term_prefixes | positions, np.iinfo(np.int64).max)
        self.document_offsets = lengths_to_offsets(doc_lengths)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.document_offsets, positions, "right") - 1

    def search(self, windows: BenchmarkWindows, slop: int) -> np.ndarray:
        """Return matching passages as (item, start, end) rows, with overlaps merged per item.

        A window matches where its words occur in order within one document, with at most ``slop``
        other words between the first and the last.
        """
        query_term_ids = (
            pc.index_in(self._terms, windows.terms).fill_null(-1).to_numpy()
        )
        shared_ids = np.flatnonzero(query_term_ids >= 0)
        # Both lookup arrays get a trailing entry for the padding id -1, which therefore ranks as
        # the most frequent term.
        segment_term_ids = np.full(len(windows.terms) + 1, -1)
        counts = np.append(
            np.zeros(len(windows.terms), np.int32), np.iinfo(np.int32).max
        )
        (
            segment_term_ids[query_term_ids[shared_ids]],
            counts[query_term_ids[shared_ids]],
        ) = (shared_ids, self._counts[shared_ids])

        min_counts = counts[windows.words].min(axis=1)
        candidates = np.flatnonzero(min_counts)
        passages = np.empty((0, 3), np.int64)
        for batch in split_by_weight(
            min_counts[candidates] * (slop + 1), _CANDIDATES_AT_ONCE
        ):
            words = windows.words[candidates[batch]]
            items = windows.items[candidates[batch]]
            terms = segment_term_ids[words]
            rarest_first = np.argsort(counts[words], axis=1, kind="stable")
            window_ids, starts = self._intersect(terms, rarest_first, slop)
            ends = self._ends(terms, window_ids, starts)
            document_ends = self.document_offsets[self.document_at(starts) + 1]
            max_lengths = (terms >= 0).sum(axis=1) + slop
            is_match = ends <= np.minimum(
                starts + max_lengths[window_ids], document_ends
            )
            matches = np.stack([items[window_ids], starts, ends], axis=1)[is_match]
            passages = _merge_overlapping_passages(np.concatenate([passages, matches]))
        return passages

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's first occurrence at or after the given position.

        Returns a position past the end of the segment where there is none.
        """
        term_prefixes = terms << _POSITION_BITS
        next_postings = self._postings[
            np.searchsorted(self._postings, term_prefixes | positions)
        ]
        return np.minimum(next_postings - term_prefixes, len(self._postings))

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the posting lists to get candidate (window, start) pairs.

        Each list is shifted back by its term's offset within the window.
        """
        rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
        window_ids = np.repeat(np.arange(len(terms)), self._counts[rarest_terms])
        postings = self._postings[
            concat_ranges(self._list_offsets[rarest_terms], self._counts[rarest_terms])
        ]
        starts = ((postings & _POSITION_MASK) - rarest_first[window_ids, 0])[
            :, None
        ] - np.arange(slop + 1)
        window_ids = np.repeat(window_ids, slop + 1)[starts.ravel() >= 0]
        starts = starts[starts >= 0]
        for offsets in rarest_first.T[1:]:
            term = terms[window_ids, offsets[window_ids]]
            earliest = starts + offsets[window_ids]
            keep_mask = (term < 0) | (
                self._next(np.maximum(term, 0), earliest) <= earliest + slop
            )
            window_ids = window_ids[keep_mask]
            starts = starts[keep_mask]
        first_word_matches = self._next(terms[window_ids, 0], starts) == starts
        return window_ids[first_word_matches], starts[first_word_matches]

    def _ends(
        self, terms: np.ndarray, window_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's end position by greedily matching its words in order."""
        ends = starts
        for column in terms.T:
            term = column[window_ids]
            ends = np.where(term < 0, ends, self._next(np.maximum(term, 0), ends) + 1)
        return ends
