"""Test the count filter against exact counts, and scores against a dict-based reference model."""

import math
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homefeed.llm import count_filter, count_shards
from homefeed.llm.language_model import LanguageModel
from homefeed.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [2**28, 0], ids=["broadcast", "at the shards"]
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, length):
    padded = ["start"] * (length - 1) + tokenize(text)
    return list(zip(*(padded[offset:] for offset in range(length))))


def brute_force_scores(training_rows, scoring_rows, order):
    lengths = range(1, order + 1)
    counts = Counter(
        ngram
        for _, text in training_rows
        for n in lengths
        for ngram in extract_ngrams(text, n)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1

    def quantised_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 1) / total
        context_count = (
            len(training_rows) if ngram[-2] == "start" else capped_count(ngram[:-1])
        )
        backoff_weight = (context_count + 1) ** -0.08
        return (1 - backoff_weight) * capped_count(ngram) / max(
            context_count, 1
        ) + backoff_weight * probability(ngram[1:])

    def capped_count(ngram):
        return (
            min(quantised_count(ngram), len(training_rows))
            if ngram[0] == "start"
            else quantised_count(ngram)
        )

    for doc_id, text in scoring_rows:
        exact_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(math.log10((count + 1) / total) for count in exact_counts)
        score = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        yield doc_id, len(exact_counts), np.count_nonzero(
            exact_counts
        ).item(), base_score, score


def test_count_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(9)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(1.6, 100_000)
    counts[50_000:] = 0
    cells = count_filter.build(keys[:50_000], counts[:50_000], bits_per_member=10)
    levels = count_filter.probe(
        cells, keys, np.zeros(len(keys), int), np.full(len(keys), len(cells))
    )
    errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert (
        errors.min() == 0
        and 0 < (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


@JOIN_STRATEGIES
def test_edge_cases_match_brute_force_with_oversized_filter(spark, tmp_path, limit):
    training_rows = [row for row in EDGE_CASE_ROWS if row[0] != 7] + [
        (20, generate_text(20, 400, vocabulary=6))
    ]
    scoring_rows = [*EDGE_CASE_ROWS, (21, generate_text(21, 50, vocabulary=8))]
    docs = with_conflicting_columns(documents(spark, training_rows))
    LanguageModel.train(
        docs, f"{tmp_path}/model", order=3, bits_per_member=20_000, shard_bytes=400
    )
    model = LanguageModel(spark, f"{tmp_path}/model")
    scores_df = model.score(
        with_conflicting_columns(documents(spark, scoring_rows)),
        max_broadcast_bytes=limit,
    )
    assert_same_rows(
        scores_df.collect(), brute_force_scores(training_rows, scoring_rows, order=3)
    )


def test_broadcast_and_sharded_lookups_have_same_false_positives(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
    )
    model = LanguageModel.train(
        docs.where("doc_id < 30"), f"{tmp_path}/model", shard_bytes=9_000
    )
    assert collect_sorted_rows(model.score(docs)) == collect_sorted_rows(
        model.score(docs, max_broadcast_bytes=0)
    )


@JOIN_STRATEGIES
def test_unigram_model_matches_brute_force(spark, tmp_path, limit):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = LanguageModel.train(
        docs, f"{tmp_path}/model", order=1, bits_per_member=20_000
    )
    scores_df = model.score(docs, max_broadcast_bytes=limit)
    assert_same_rows(
        scores_df.collect(), brute_force_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS, order=1)
    )


def test_shard_batches_small_lookup_requests(monkeypatch):
    word_hashes, ngram_hashes = np.random.default_rng(4).integers(
        0, 2**64, (2, 500), np.uint64
    )
    counts = np.arange(500) % 7
    count_batch = count_shards.build_count_batch(
        1, word_hashes.repeat(counts), ngram_hashes.repeat(counts)
    )
    shard = count_shards.make_shard_builder(20_000)((pa.scalar(0),), [count_batch])
    requests = zip(pa.array(range(500)), word_hashes[:, None], ngram_hashes[:, None])
    request_batches = [
        count_shards.build_request_batch(1, *request) for request in requests
    ]
    tables = map(pa.Table.from_batches, (shard, request_batches))
    combined = pa.concat_tables(tables, promote_options="default")

    probe_spy = Mock(wraps=count_filter.probe)
    monkeypatch.setattr(count_filter, "probe", probe_spy)
    batches = combined.combine_chunks().to_batches(max_chunksize=300)
    responses = pa.Table.from_batches(
        count_shards.serve_lookup_requests(batches)
    ).to_pydict()

    assert probe_spy.call_count == 2 * len(batches)
    assert responses["answered"] == list(range(500))
    assert responses["exact"] == [count.tobytes() for count in counts]
    expected_levels = [bytes([count.bit_length()]) for count in counts.tolist()]
    assert responses["word_levels"] == responses["gram_levels"] == expected_levels


@JOIN_STRATEGIES
def test_handles_empty_training_or_scoring_input(spark, tmp_path, limit):
    model = LanguageModel.train(documents(spark, []), f"{tmp_path}/model")
    scores_df = model.score(documents(spark, [(1, "a b")]), max_broadcast_bytes=limit)
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, []), max_broadcast_bytes=limit).isEmpty()


def test_query_computes_exact_baseline_and_beats_it_on_held_out_texts(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"]))
    training_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    actual = language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        [row[:4] for row in brute_force_scores(training_rows, rows, order=1)],
    )
    assert {row.train_tokens for row in actual} == {
        sum(len(tokenize(t)) for _, t in training_rows)
    }
    held_out_rows = [row for row in actual if row.held_out]
    assert len(held_out_rows) == len(rows) - len(training_rows)
    assert np.mean([row.base_score < row.score < 0 for row in held_out_rows]) > 0.9
