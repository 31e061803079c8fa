"""Test token ids against the reference tokenizer, and shards for a lossless round trip."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from homefeed.llm import token_shards, tokenizing
from homefeed.llm.grammar import compress
from homefeed.llm.queries import token_checksums
from homefeed.llm.token_shards import PackingConfig, TokenShards
from homefeed.llm.tokenizing import CachingEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r'<.,|1aé×÷ſя漢\x00\x1c\x85  　",
    *("  ", "\n\n", "'s", " the", " unpronounceableness", "<|endoftext|>", "x" * 7),
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer_and_encoder(name="byte_bpe_50k.json"):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def encode_with_reference(text, name="byte_bpe_50k.json"):
    return (
        load_tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
@example(["\n\n", "0", "a\n\n<|endoftext|>"])
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    assert encode_texts(load_tokenizer_and_encoder(name)[1], texts) == [
        encode_with_reference(t, name) for t in texts
    ]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 700)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
    encoder = CachingEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    for seed in range(30):
        text = generate_text(seed, 10 * seed, vocabulary=40)
        assert encode_texts(encoder, [text]) == [encode_with_reference(text)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(2, 4))
def test_grammar_compression_round_trips(ids, min_count):
    grammar, symbols = compress(np.array(ids, np.uint32), min_count, min_gain=0)
    assert grammar.expand(symbols).tolist() == ids
    for symbol, length in enumerate(grammar.lengths):
        assert len(grammar.expand(np.array([symbol]))) == length


def test_nested_rules_compress_repeats_to_few_symbols():
    grammar, symbols = compress(np.tile(np.arange(100, dtype=np.uint32), 256), 2, 0)
    assert len(symbols) <= 8 and len(grammar.rules) < 130
    assert len(compress(np.zeros(1024, np.uint32), 2, 0)[1]) <= 20


def test_large_alphabet_uses_uint32_symbols():
    ids = np.tile(np.arange(70_000, dtype=np.uint32) * 3, 4)
    grammar, symbols = compress(ids, 4, 0.02)
    assert symbols.dtype == np.uint32 and len(symbols) < len(ids)
    assert np.array_equal(grammar.expand(symbols), ids)


@pytest.fixture(scope="module")
def odd_shards(spark, tmp_path_factory):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    path = str(tmp_path_factory.mktemp("tokens") / "odd [1]")
    return TokenShards.write(
        docs, path, get_tokenizer_path(), PackingConfig(shard_bytes=200)
    )


def decode_shards(shards):
    sorted_rows = shards.documents().orderBy("start").collect()
    lengths = [row.n_tokens for row in sorted_rows]
    assert [row.start for row in sorted_rows] == [
        sum(lengths[:n]) for n in range(len(lengths))
    ]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in sorted_rows]


def test_edge_cases_round_trip_in_doc_id_order(odd_shards):
    actual = decode_shards(odd_shards)
    assert_same_rows(
        actual,
        [
            (doc_id, [*encode_with_reference(text), 0])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_spans_support_random_access(spark, odd_shards):
    stream = [token for _, ids in decode_shards(odd_shards) for token in ids]
    size = len(stream)
    non_empty_spans = [
        (0, 1),
        (0, size),
        (90, 400),
        (70_001, 70_050),
        (size - 900, size + 5),
        (-3, 2),
    ]
    spans_df = table(
        spark,
        "start long, end long",
        [*non_empty_spans, (0, 1), (5, 5), (size, size + 1)],
    )
    expected = [
        (start, end, stream[max(start, 0) : end]) for start, end in non_empty_spans
    ]
    assert collect_sorted_rows(odd_shards.spans(spans_df)) == sorted(expected)


def test_write_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path / "tokens"), get_tokenizer_path()
    assert TokenShards.write(*args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenShards.write(*args)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write = token_shards._write_shards

    def write_and_fail_first_attempt(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    monkeypatch.setattr(token_shards, "_write_shards", write_and_fail_first_attempt)
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(9)]
    shards = TokenShards.write(
        documents(spark, rows), f"{tmp_path}/out", get_tokenizer_path()
    )
    assert decode_shards(shards) == [
        (doc_id, [*encode_with_reference(text), 0]) for doc_id, text in rows
    ]


def test_query_matches_reference_tokenizer_and_compresses_output(
    spark, data_dir, tmp_path
):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*encode_with_reference(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(token_checksums(spark, data_dir, f"{tmp_path}/out"))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("out/shards/*"))
        < 0.7 * 2 * start
    )
