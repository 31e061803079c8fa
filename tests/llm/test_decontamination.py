"""Test phrase and proximity search against a brute-force scan of every position."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homefeed.llm import postings
from homefeed.llm.decontamination import (
    PositionalIndex,
    SearchConfig,
    drop_contaminated,
)
from homefeed.llm.postings import (
    IndexSegment,
    build_postings,
    split_words,
    build_windows,
)
from homefeed.llm.queries import benchmark_overlap
from homefeed.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_query,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_ITEMS = [
    (1, generate_text(9, 14).upper().replace(" ", ", ")),
    (10, generate_text(9, 11)),
    (2, "Two words"),
    (2, "one"),
    (3, generate_text(7, 9) + " unheard"),
    (4, " ".join(generate_text(7, 60_000).split()[-10:])),
    (None, "漢字 🙂"),
    (5, None),
    (6, "?!"),
    (7, "éé ß"),
]


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_matched_positions(text, item, width, slop=0):
    """Return the word positions in the text covered by a match of any of the item's windows."""
    words = words_of(text)
    item_words = words_of(item)
    matched = set()
    for offset in range(max(len(item_words) - width + 1, bool(item_words))):
        window = item_words[offset : offset + width]
        for start in (pos for pos, word in enumerate(words) if word == window[0]):
            remaining = list(window)
            for end, word in enumerate(
                words[start : start + len(window) + slop], start + 1
            ):
                if word == remaining[0]:
                    del remaining[0]
                if not remaining:
                    matched.update(range(start, end))
                    break
    return matched


TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from("abcB"), max_size=14).map(" ".join), max_size=5
)


@settings(max_examples=300, deadline=None)
@given(
    TEXTS_STRATEGY,
    TEXTS_STRATEGY,
    st.integers(1, 4),
    st.integers(0, 3),
    st.sampled_from([3, 1000]),
)
def test_segment_search_matches_brute_force(texts, items, width, slop, batch_size):
    terms, words, offsets = split_words([text.encode() for text in texts])
    segment = IndexSegment(terms, *build_postings(words), np.diff(offsets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(postings, "_CANDIDATES_AT_ONCE", batch_size)
        passages = segment.search(
            build_windows([item.encode() for item in items], width), slop
        )
    assert [
        (item_idx, pos)
        for item_idx, start, end in passages
        for pos in range(start, end)
    ] == [
        (item_idx, offset + pos)
        for item_idx, item in enumerate(items)
        for text, offset in zip(texts, offsets)
        for pos in sorted(find_matched_positions(text, item, width, slop))
    ]


@pytest.fixture(scope="module")
def odd_index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "odd")
    PositionalIndex.build(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), path, 500
    )
    return PositionalIndex.open(spark, path)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_edge_cases_match_brute_force_for_any_block_size(spark, odd_index, block_bytes):
    def build_expected_row(doc_id, text):
        hits = [
            (str(item_id or ""), find_matched_positions(text, item, 10))
            for item_id, item in BENCHMARK_ITEMS
        ]
        covered = set().union(*(positions for _, positions in hits))
        return (
            doc_id,
            len(words_of(text)),
            len(covered),
            sorted({i for i, positions in hits if positions}),
        )

    actual = odd_index.contamination(
        make_benchmark_df(spark, BENCHMARK_ITEMS), SearchConfig(block_bytes=block_bytes)
    )
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert_same_rows(actual, [build_expected_row(*row) for row in EDGE_CASE_ROWS])
    assert sum(row.n_hit > 0 for row in actual) == 7


def test_slop_matches_passage_with_inserted_words(spark, odd_index):
    words = generate_text(11, 12).split()
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(words[:4] + words[5:8] + words[9:]))]
    )
    assert odd_index.matches(benchmark_df, SearchConfig(slop=1)).isEmpty()
    matches_df = odd_index.matches(benchmark_df, SearchConfig(slop=2))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "start", "end") == [
        (None, "1", 0, 12)
    ]


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS[:1]))
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"),
        [r for r in EDGE_CASE_ROWS if r[1] != generate_text(9, 40)],
    )


def test_handles_empty_benchmark_or_corpus(spark, odd_index, tmp_path):
    assert collect_sorted_rows(
        odd_index.contamination(make_benchmark_df(spark, [])), "n_hit"
    ) == [(0,)] * len(EDGE_CASE_ROWS)
    empty_index = PositionalIndex.build(documents(spark, []), f"{tmp_path}/index")
    assert empty_index.contamination(
        make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_query(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )
