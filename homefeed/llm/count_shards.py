"""Hash-sharded n-gram counts: building shards and looking up counts in one or all of them.

Shards are ranges of 64-bit keys. Within a shard, an n-gram is identified by a 32-bit *tag*, which
halves the shuffled data. A tag collision can only inflate counts, like a false positive in the
filter, and is far rarer. Words keep their full keys because they are also counted exactly. In this
module, ``grams`` are n-grams of two or more words.

All data from one text chunk for one shard is packed into a single row. These rows become smaller
and more numerous as the corpus grows, so they are always processed in batches.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homefeed.llm import count_filter
from homefeed.llm.arrays import (
    Batches,
    concat_binary,
    lengths_to_offsets,
    pack_binary,
    find_run_starts,
    unpack_binary,
)

COUNTS_SCHEMA = (
    "shard long, words binary, word_counts binary, grams binary, gram_counts binary"
)
SHARDS_SCHEMA = (
    "shard long, tokens long, vocabulary long, cell_count long, "
    "words binary, counts binary, cells binary"
)
REQUESTS_SCHEMA = "shard long, words binary, grams binary, chunk long"
RESPONSES_SCHEMA = (
    "answered long, shard long, exact binary, word_levels binary, gram_levels binary"
)

_MERGE_THRESHOLD_KEYS = 2**19


class Answer(NamedTuple):
    """Lookup result: exact counts for words, and filter levels for both words and n-grams."""

    exact: np.ndarray
    word_levels: np.ndarray
    gram_levels: np.ndarray

    @classmethod
    def gathered(cls, responses: pa.Table) -> "Answer":
        """Combine the responses from all shards for one chunk, in sorted key order."""
        responses = responses.sort_by("shard")
        levels = (
            concat_binary(responses[name], np.uint8)
            for name in ("word_levels", "gram_levels")
        )
        return cls(concat_binary(responses["exact"], np.int64), *levels)


class Shards(NamedTuple):
    """One or more concatenated shards, with the offset and size of each filter in ``cells``."""

    words: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def single(
        cls, words: np.ndarray, counts: np.ndarray, cells: np.ndarray
    ) -> "Shards":
        """Wrap a single shard. All keys map to it, so n-grams can be looked up by tag alone."""
        return cls(words, counts, cells, np.array([0]), np.array([len(cells)]))

    def ask(self, words: np.ndarray, grams: np.ndarray) -> Answer:
        """Look up keys, which may be unsorted and contain duplicates."""
        return Answer(self._exact(words), self._levels(words), self._levels(grams))

    def _exact(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return self.counts[indices].astype(np.int64) * (self.words[indices] == keys)

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = _get_shard_ids(keys, len(self.starts))
        tags = _get_key_tags(keys).astype(np.uint64)
        return count_filter.probe(
            self.cells, tags, self.starts[shard_ids], self.sizes[shard_ids]
        )


_EMPTY_SHARDS = Shards.single(
    np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(1, np.uint64)
)


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Map keys to shards by their upper 32 bits, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * shard_count >> 32).view(np.int64)


def _get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key."""
    return keys.astype(np.uint32)


def _partition_by_shard(
    shard_count: int, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.RecordBatch:
    """Partition columns by shard. Each column is a pair of sorted keys and their values."""
    shard_ids = {
        name: _get_shard_ids(keys, shard_count) for name, (keys, _) in columns.items()
    }
    distinct_shards = np.unique(
        np.concatenate([ids[find_run_starts(ids)] for ids in shard_ids.values()])
    )
    boundaries = np.append(distinct_shards, shard_count)
    packed_columns = {
        name: pack_binary(values, np.searchsorted(shard_ids[name], boundaries))
        for name, (_, values) in columns.items()
    }
    return pa.record_batch({"shard": distinct_shards, **packed_columns})


def build_count_batch(
    shard_count: int, words: np.ndarray, grams: np.ndarray
) -> pa.RecordBatch:
    """Count the occurrences of each key in a chunk and return ``COUNTS_SCHEMA`` rows."""
    words, word_counts = np.unique(words, return_counts=True)
    grams, gram_counts = np.unique(grams, return_counts=True)
    return _partition_by_shard(
        shard_count,
        words=(words, words),
        word_counts=(words, word_counts.astype(np.uint32)),
        grams=(grams, _get_key_tags(grams)),
        gram_counts=(grams, gram_counts.astype(np.uint32)),
    )


def build_request_batch(
    shard_count: int, chunk_id: pa.Scalar, words: np.ndarray, grams: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate a chunk's keys and return their lookup requests as ``REQUESTS_SCHEMA`` rows."""
    words, grams = (
        keys[find_run_starts(keys)] for keys in map(np.sort, (words, grams))
    )
    requests = _partition_by_shard(
        shard_count, words=(words, words), grams=(grams, _get_key_tags(grams))
    )
    return requests.append_column("chunk", pa.repeat(chunk_id, len(requests)))


class _CountAccumulator:
    """Sums counts by key, using memory proportional to the number of distinct keys."""

    def __init__(self, key_dtype: type) -> None:
        self._keys = [np.empty(0, key_dtype)]
        self._counts = [np.empty(0, np.int64)]

    def add(self, keys: pa.Array, counts: pa.Array) -> None:
        self._keys.append(concat_binary(keys, self._keys[0].dtype))
        self._counts.append(concat_binary(counts, np.uint32))
        if sum(map(len, self._keys)) > 2 * len(self._keys[0]) + _MERGE_THRESHOLD_KEYS:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self._keys) > 1:
            keys = np.concatenate(self._keys)
            counts = np.concatenate(self._counts)
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            starts = find_run_starts(keys)
            self._keys, self._counts = [keys[starts]], [
                np.add.reduceat(counts[sort_order], starts)
            ]
        return self._keys[0], self._counts[0]


def make_shard_builder(bits_per_member: int) -> Callable:
    """Return a function that reduces a shard's ``COUNTS_SCHEMA`` rows to one ``SHARDS_SCHEMA`` row."""

    def build_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        word_acc = _CountAccumulator(np.uint64)
        gram_acc = _CountAccumulator(np.uint32)
        for batch in batches:
            word_acc.add(batch["words"], batch["word_counts"])
            gram_acc.add(batch["grams"], batch["gram_counts"])
        (words, counts), (grams, gram_counts) = word_acc.totals(), gram_acc.totals()
        tags = np.concatenate([_get_key_tags(words), grams], dtype=np.uint64)
        cells = count_filter.build(
            tags, np.append(counts, gram_counts), bits_per_member
        )
        stats = {
            "tokens": int(counts.sum()),
            "vocabulary": len(words),
            "cell_count": len(cells),
        }
        arrays = {
            "words": words.tobytes(),
            "counts": counts.tobytes(),
            "cells": cells.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"shard": key[0].as_py(), **stats, **arrays}])

    return build_shard


def _build_response_batch(shard: Shards, requests: pa.RecordBatch) -> pa.RecordBatch:
    words = concat_binary(requests["words"], np.uint64)
    grams = concat_binary(requests["grams"], np.uint32)
    word_offsets, gram_offsets = (
        lengths_to_offsets(pc.binary_length(requests[name]).to_numpy()) // keys.itemsize
        for name, keys in (("words", words), ("grams", grams))
    )
    result = shard.ask(words, grams.astype(np.uint64))
    return pa.record_batch(
        {
            "answered": requests["chunk"],
            "shard": requests["shard"],
            "exact": pack_binary(result.exact, word_offsets),
            "word_levels": pack_binary(result.word_levels, word_offsets),
            "gram_levels": pack_binary(result.gram_levels, gram_offsets),
        }
    )


def serve_lookup_requests(batches: Batches) -> Batches:
    """Yield ``RESPONSES_SCHEMA`` rows. Each shard's row must immediately precede its requests."""
    shard_cache: dict[int, Shards] = {}
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise([*find_run_starts(shard_ids), len(batch)]):
            shard_id, rows = shard_ids[start], batch[start:end]
            if rows["cells"][0].is_valid:
                words, cells = (
                    unpack_binary(rows[name][0], np.uint64)
                    for name in ("words", "cells")
                )
                shard_cache = {
                    shard_id: Shards.single(
                        words, unpack_binary(rows["counts"][0], np.int64), cells
                    )
                }
                rows = rows[1:]
            if len(rows):
                yield _build_response_batch(
                    shard_cache.get(shard_id, _EMPTY_SHARDS), rows
                )
