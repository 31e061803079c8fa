"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from homefeed.llm.sketches import (
    Sketcher,
    sketch_to_hex,
    containment,
    merge,
    jaccard_similarity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_sketches(spark, sketcher, pairs, *operations):
    texts_df = table(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    sketches_df = texts_df.withColumns(
        {name: sketcher.sketch(F.col(name)) for name in "ab"}
    )
    columns = [operation(F.col("a"), F.col("b")) for operation in operations]
    return sketches_df.orderBy("n").select(*columns).collect()


def test_unscaled_sketches_contain_every_shingle_of_edge_cases(spark):
    sketches_df = Sketcher(scale=1).documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_native_plan(sketches_df)
    sizes_df = sketches_df.select(
        "doc_id", F.size("sketch.hashes"), F.length(sketch_to_hex(F.col("sketch")))
    )
    expected_sizes = [
        (doc_id, len(extract_shingles(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        sizes_df.collect(),
        [(doc_id, size, 16 * size) for doc_id, size in expected_sizes],
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs = documents(spark, [(1, generate_text(1, 4_000))])
    unscaled, scaled = (
        Sketcher(scale=scale).documents(docs).first().sketch for scale in (1, 8)
    )
    assert scaled.hashes == [value for value in unscaled.hashes if value < 2**60]
    estimate = Sketcher().shingle_count(F.col("sketch"))
    assert Sketcher().documents(docs).select(estimate).first()[0] == pytest.approx(
        3_996, rel=0.15
    )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    long_text = generate_text(1, 100_000)
    half_overlapping_text = (
        " ".join(long_text.split()[70_000:70_600]) + " " + generate_text(2, 600)
    )
    pairs = [
        (generate_text(1, 500), long_text),
        (half_overlapping_text, long_text),
        (generate_text(3, 500), long_text),
    ]
    actual = compare_sketches(spark, Sketcher(), pairs, containment, jaccard_similarity)
    assert [containment_score for containment_score, _ in actual] == [
        1,
        pytest.approx(0.5, abs=0.12),
        0,
    ]
    assert max(similarity for _, similarity in actual) < 0.01


def test_merge_returns_sketch_of_union(spark):
    words = generate_text(1, 900).split()
    pairs = [(" ".join(words[:500]), " ".join(words[400:])), (" ".join(words), None)]
    merged_sketch, full_sketch = compare_sketches(spark, Sketcher(), pairs, merge)
    assert merged_sketch == full_sketch


def test_distinguishes_short_texts_with_no_sampled_hashes(spark):
    pairs = [("A  b", "a\nb"), ("a b", "a c"), (None, " "), ("", "a")]
    actual = compare_sketches(
        spark, Sketcher(scale=2**40), pairs, jaccard_similarity, containment
    )
    assert actual == [(1, None), (0, None), (1, None), (0, None)]


def test_empty_input_returns_no_rows(spark):
    assert Sketcher().documents(documents(spark, [])).isEmpty()
