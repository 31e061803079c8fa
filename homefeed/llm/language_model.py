"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
token. Words and n-grams are identified by their hashes. Every training n-gram is counted, with no
pruning. The model is sharded by hash. Each shard has a filter sized for its own counts, plus exact
word counts for computing a baseline score.

The probability of a word ``w`` given a history ``h`` is::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = weight * c(h w) / c(h) + (1 - weight) * P(w | h without its first word)
    weight   = 1 - (c(h) + 1) ** -novelty_decay

Every count ``c`` is read from the filter. The backoff weight follows Heaps' law: the more frequent
a history is, the less likely an unseen word is to follow it. An n-gram's count is capped at the
counts of its lower-order n-grams, which removes many false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm import count_filter, count_shards
from homefeed.llm.arrays import (
    Batches,
    iter_rows,
    lengths_to_offsets,
    splitmix64,
    iter_text_chunks,
    to_utf8_bytes,
)
from homefeed.llm.count_shards import Answer, Shards
from homefeed.llm.tables import (
    doc_id,
    small_arrow_batches,
    text_or_empty,
    write_large_rows,
)
from homefeed.storage.paths import escape_glob
from homefeed.storage.scratch import new_scratch_path, stage

# Words never contain whitespace, so these two markers cannot be confused with a word.
_EOS_TOKEN = b"\n"
_BOS_HASH = xxhash.xxh3_64_intdigest(b" ")

_COUNT_CHUNK_BYTES = 4 * 2**20
_SCORE_CHUNK_BYTES = 2**20
# Split a small corpus into smaller shards, up to this many, to keep the build parallel.
_SMALL_SHARD_BYTES = 4 * 2**20
_MAX_SMALL_SHARDS = 256

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Takes sorted, distinct word keys and sorted, distinct higher-order n-gram keys.
LookupFn = Callable[[np.ndarray, np.ndarray], Answer]


def _lag_tokens(
    values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag per-token values by one position, using ``fill_value`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per order) and the text offsets."""
    tokenized_texts = (
        chain(text.lower().split(), [_EOS_TOKEN]) for text in to_utf8_bytes(texts)
    )
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
        for tokens in tokenized_texts
    ]
    offsets = lengths_to_offsets(map(len, hashes))
    keys = np.empty((order, offsets[-1]), np.uint64)
    np.concatenate(hashes, out=keys[0])
    for history_length in range(1, order):
        history_keys = _lag_tokens(keys[history_length - 1], offsets, _BOS_HASH)
        keys[history_length] = splitmix64(history_keys + history_length) + keys[0]
    return keys, offsets


def _count_chunks(order: int, shard_count: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        keys, _ = _compute_ngram_keys(chunk["text"], order)
        yield count_shards.build_count_batch(shard_count, keys[0], keys[1:].ravel())


def _lookup_broadcast(model: Broadcast, words: np.ndarray, grams: np.ndarray) -> Answer:
    return model.value.ask(words, grams)


@dataclass(frozen=True)
class _Scorer:
    """Computes document scores from n-gram counts and training set statistics."""

    order: int
    novelty_decay: float
    documents: int
    tokens: int
    vocabulary: int

    def score(
        self, lookup_fn: LookupFn, doc_ids: pa.Array, texts: pa.Array
    ) -> pa.RecordBatch:
        keys, offsets = _compute_ngram_keys(texts, self.order)
        words, word_indices = np.unique(keys[0], return_inverse=True)
        grams, gram_indices = np.unique(keys[1:].ravel(), return_inverse=True)
        result = lookup_fn(words, grams)
        exact_counts = result.exact[word_indices]
        counts = count_filter.levels_to_counts(result.word_levels[word_indices])
        gram_levels = result.gram_levels[gram_indices].reshape(keys[1:].shape)

        smoothed_total = self.tokens + self.vocabulary + 1
        probs = (np.minimum(counts, self.tokens) + 1) / smoothed_total
        for gram_counts in map(count_filter.levels_to_counts, gram_levels):
            history_counts = _lag_tokens(counts, offsets, self.documents)
            counts = np.minimum(gram_counts, np.minimum(history_counts, counts))
            backoff_weight = (history_counts + 1) ** -self.novelty_decay
            probs = (1 - backoff_weight) * counts / np.maximum(
                history_counts, 1
            ) + backoff_weight * probs

        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(exact_counts > 0, dtype=np.int64),
                "base_score": sum_per_text(
                    np.log10((exact_counts + 1) / smoothed_total)
                ),
                "score": sum_per_text(np.log10(probs)),
            }
        )

    def score_batches(self, lookup_fn: LookupFn, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _SCORE_CHUNK_BYTES):
            yield self.score(lookup_fn, chunk["doc_id"], chunk["text"])


def _serialize_chunks(batches: Batches) -> Batches:
    """Serialize each chunk to one compressed binary value, for storage during the shard lookups."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_chunk(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _build_lookup_requests(order: int, shard_count: int, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        keys, _ = _compute_ngram_keys(_deserialize_chunk(row["rows"])["text"], order)
        yield count_shards.build_request_batch(
            shard_count, row["chunk"], keys[0], keys[1:].ravel()
        )


class LanguageModel:
    """A trained n-gram model stored in a directory.

    Every row is a document regardless of its id, and duplicate rows are counted each time. A null or
    blank text contains only the EOS token, and long texts are not truncated. A model trained on no
    rows has an empty vocabulary and scores every text 0. Scoring empty input gives empty output.

    Attributes:
        tokens: the number of training tokens, N.
        vocabulary: the number of distinct training tokens, V.
        size_bytes: the total in-memory size of all shards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._shards = spark.read.parquet(escape_glob(f"{path}/shards"))
        settings = spark.read.parquet(escape_glob(f"{path}/settings")).first()
        self._order, self._shard_count, self._documents = settings
        totals = self._shards.agg(
            *map(F.sum, ("tokens", "vocabulary", "cell_count"))
        ).first()
        self.tokens, self.vocabulary, self._cell_count = (
            total or 0 for total in totals
        )
        self.size_bytes = 8 * (
            2 * self.vocabulary + self._cell_count + 2 * self._shard_count
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        order: int = 2,
        bits_per_member: int = 10,
        shard_bytes: int = 32 * 2**20,
    ) -> "LanguageModel":
        """Count all n-grams of up to ``order`` tokens and write the model to a new directory.

        Ten bits per member give a false positive rate of about 2%. There is at least one shard per
        ``shard_bytes`` of text per n-gram order, which bounds the shard size as the corpus grows.
        """
        if order < 1 or bits_per_member < 1:
            raise ValueError("the order and the bits per member must be 1 at least")
        texts_df = docs.select(text_or_empty())
        doc_count, text_bytes = texts_df.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        estimated_bytes = (text_bytes or 1) * order
        shard_count = math.ceil(
            max(
                estimated_bytes / shard_bytes,
                min(estimated_bytes / _SMALL_SHARD_BYTES, _MAX_SMALL_SHARDS),
            )
        )
        counts_df = texts_df.mapInArrow(
            partial(_count_chunks, order, shard_count), count_shards.COUNTS_SCHEMA
        )
        build_shard = count_shards.make_shard_builder(bits_per_member)
        shards_df = counts_df.groupBy("shard").applyInArrow(
            build_shard, count_shards.SHARDS_SCHEMA
        )
        with small_arrow_batches(docs.sparkSession):
            write_large_rows(shards_df, f"{path}/shards")
        settings = {"order": order, "shard_count": shard_count, "documents": doc_count}
        columns = (F.lit(value).alias(name) for name, value in settings.items())
        docs.sparkSession.range(1, numPartitions=1).select(*columns).write.parquet(
            f"{path}/settings"
        )
        return cls(docs.sparkSession, path)

    def score(
        self,
        docs: DataFrame,
        novelty_decay: float = 0.08,
        max_broadcast_bytes: int = 2**28,
    ) -> DataFrame:
        """Return each document's ``n_tokens``, in-vocabulary ``n_known`` and two log10 probabilities.

        ``score`` comes from the n-gram model, and ``base_score`` from an add-one smoothed unigram
        model with exact counts. The model is broadcast if it fits in ``max_broadcast_bytes``.
        Otherwise, lookup requests are shuffled to the shards, which gives identical scores. Scores
        are materialized eagerly so that the executors can release the model.
        """
        scorer = _Scorer(
            self._order, novelty_decay, self._documents, self.tokens, self.vocabulary
        )
        texts_df = docs.select(doc_id(), text_or_empty())
        with small_arrow_batches(self._spark):
            if self.size_bytes > max_broadcast_bytes:
                return stage(self._score_at_shards(texts_df, scorer))
            model = self._spark.sparkContext.broadcast(self._whole())
            score_fn = partial(scorer.score_batches, partial(_lookup_broadcast, model))
            scores_df = stage(texts_df.mapInArrow(score_fn, _SCORES_SCHEMA))
        model.destroy()
        return scores_df

    def _whole(self) -> Shards:
        """Concatenate all shards on the driver. Empty shards point to a trailing zero cell."""
        vocab_sizes, filter_sizes = np.zeros((2, self._shard_count), np.int64)
        for shard_id, *shard_sizes in self._shards.select(
            "shard", "vocabulary", "cell_count"
        ).collect():
            vocab_sizes[shard_id], filter_sizes[shard_id] = shard_sizes
        word_offsets = lengths_to_offsets(vocab_sizes)
        filter_offsets = lengths_to_offsets(filter_sizes)
        arrays = {
            "words": (np.zeros(self.vocabulary, np.uint64), word_offsets),
            "counts": (
                np.zeros(self.vocabulary, np.min_scalar_type(self.tokens)),
                word_offsets,
            ),
            "cells": (np.zeros(self._cell_count + 1, np.uint64), filter_offsets),
        }
        for row in self._shards.toLocalIterator():
            for name, (merged, offsets) in arrays.items():
                merged[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                    row[name], np.uint64
                )
        filter_offsets = np.where(
            filter_sizes > 0, filter_offsets[:-1], self._cell_count
        )
        return Shards(
            *(merged for merged, _ in arrays.values()), filter_offsets, filter_sizes
        )

    def _score_at_shards(self, texts_df: DataFrame, scorer: _Scorer) -> DataFrame:
        """Look up each chunk's distinct n-grams in the shards and score it from the responses.

        Chunks are materialized first so that retried tasks see the same chunk boundaries and ids.
        """

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            rows = _deserialize_chunk(chunk["rows"][0])
            result = Answer.gathered(responses)
            return pa.table(
                scorer.score(lambda *_: result, rows["doc_id"], rows["text"])
            )

        chunks_df = texts_df.mapInArrow(_serialize_chunks, "rows binary")
        chunks_df = chunks_df.withColumn("chunk", F.monotonically_increasing_id())
        chunks_df = write_large_rows(chunks_df, new_scratch_path(self._spark))
        build_requests = partial(_build_lookup_requests, self._order, self._shard_count)
        requests_df = chunks_df.mapInArrow(build_requests, count_shards.REQUESTS_SCHEMA)
        shards_df = self._shards.select("shard", "words", "counts", "cells")
        combined_df = requests_df.unionByName(shards_df, allowMissingColumns=True)
        sorted_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", "chunk"
        )
        responses_df = sorted_df.mapInArrow(
            count_shards.serve_lookup_requests, count_shards.RESPONSES_SCHEMA
        )
        cogrouped = chunks_df.groupBy("chunk").cogroup(responses_df.groupBy("answered"))
        return cogrouped.applyInArrow(score_chunk, _SCORES_SCHEMA)
