"""Test deduplication of line windows against a single sequential pass over the corpus."""

import random

from homefeed.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from homefeed.llm.queries import deduplicated_lines
from homefeed.llm.statements import DEDUPLICATED_LINES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_query,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_line_dedup(rows):
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        non_blank = [pos for pos, line in enumerate(lines) if line.strip()]
        for positions in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[pos].strip() for pos in positions)
            if window in seen:
                removed.update(range(positions[0], positions[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_overlapping_windows_are_removed_as_one_span(spark):
    rows = [
        (None, "b\nc\nd"),
        (2, "x\na\r\n b\n\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
    ]
    assert collect_sorted_rows(find_repeated_lines(documents(spark, rows))) == [
        (None, "", 3, 3, [(0, 3)]),
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 7, 5, [(1, 6)]),
        (3, "a\nb\nz", 3, 0, []),
    ]


def test_heavily_duplicated_corpus_matches_brute_force(spark, any_route):
    rng = random.Random(5)
    lengths = [*(rng.randrange(14) for _ in range(150)), 20_000]
    lines = [*"abcdefg", "a ", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=k))) for doc_id, k in enumerate(lengths)
    ]
    result_df = find_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed") == list(
        brute_force_line_dedup(rows)
    )


def test_preserves_edge_case_rows_and_schema(spark):
    duplicate_rows = [(20, "p\nq\nr")] * 2
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *duplicate_rows, (21, "p\nq\nr\ns")])
    )
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [*EDGE_CASE_ROWS, *duplicate_rows, (21, "s")],
    )


def test_shared_window_is_kept_once_when_ids_are_duplicated(spark):
    result_df = find_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert collect_sorted_rows(result_df, "n_removed") == [(0,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_query(
        deduplicated_lines(spark, data_dir), DEDUPLICATED_LINES_SQL, data_dir
    )
