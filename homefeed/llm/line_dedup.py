"""Corpus-wide deduplication of repeated line sequences, such as menus, licences and copied text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm.spans import (
    bind_once,
    merge_spans,
    spans_or_empty,
    total_span_length,
    complement_spans,
)
from homefeed.llm.tables import ROW_KEY, wrap_rows, row_key_columns
from homefeed.operators.skew import LookupTable
from homefeed.storage.scratch import stage

# Key each window by two hashes, since a single 64-bit hash would collide at a trillion windows.
_HASH_COLUMNS = ["hash_0", "hash_1"]


def _lines(text: Column) -> Column:
    empty_array = F.array().cast("array<string>")
    return F.when(text != "", F.split(text, "\n")).otherwise(empty_array)


def _hash_line_windows(text: Column, width: int) -> Column:
    """Return the hashes and line span of each sliding window of ``width`` non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r"))
        hashes = [
            F.xxhash64(F.lit(seed), content).alias(name)
            for seed, name in enumerate(_HASH_COLUMNS)
        ]
        return F.when(
            content != "", F.struct(*hashes, line_number.cast("long").alias("number"))
        )

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            window_lines = [F.get(lines, index + offset) for offset in range(width)]
            return F.struct(
                *(
                    F.xxhash64(*(line[name] for line in window_lines)).alias(name)
                    for name in _HASH_COLUMNS
                ),
                first_line["number"].alias("start"),
                (window_lines[-1]["number"] + 1).alias("end"),
            )

        num_windows = F.greatest(F.size(lines) - width + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, num_windows), hash_window)

    return bind_once(
        F.array_compact(F.transform(_lines(text), hash_line)), hash_windows
    )


def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the merged spans of windows that duplicate an earlier one, per affected row key."""
    exploded_windows = F.inline(_hash_line_windows(F.col("text").cast("string"), width))
    windows = stage(docs.select(*row_key_columns(), exploded_windows))
    sort_fields = {"unnamed": F.isnull("doc_id")} | {
        name: F.col(name) for name in (*ROW_KEY, "start")
    }
    sort_key = F.struct(
        *(value.alias(f"first_{name}") for name, value in sort_fields.items())
    )
    window_stats = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(sort_key).alias("at"), F.count("*").alias("n")
    )
    first_seen = LookupTable(
        window_stats.where("n > 1").select(*_HASH_COLUMNS, "at.*"), _HASH_COLUMNS
    )
    duplicates = first_seen.join(windows).where(
        sort_key > F.struct(*(f"first_{n}" for n in sort_fields))
    )
    doc_spans = duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return doc_spans.select(*ROW_KEY, merge_spans(F.col("spans")).alias("removed"))


def _with_removed_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the wrapped rows with the ``removed`` line spans and the remaining ``kept`` text."""
    if window_lines < 1:
        raise ValueError("a window needs a line at least")

    def join_kept_lines(lines: Column) -> Column:
        def get_span_lines(span: Column) -> Column:
            line_numbers = F.sequence(span["start"], span["end"] - 1)
            return F.transform(
                line_numbers, lambda line_number: F.get(lines, line_number.cast("int"))
            )

        kept_spans = complement_spans(F.col("removed"), F.size(lines))
        return F.array_join(F.flatten(F.transform(kept_spans, get_span_lines)), "\n")

    text = F.col("row.text").cast("string")
    joined = LookupTable(_find_duplicate_spans(docs, window_lines), ROW_KEY).join(
        wrap_rows(docs), "left"
    )
    kept_text = F.when(F.isnull("removed"), text).otherwise(
        bind_once(_lines(text), join_kept_lines)
    )
    return joined.withColumn("kept", kept_text)


def find_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return each document's cleaned ``text``, ``n_lines``, ``n_removed`` and ``removed`` spans.

    Windows of ``window_lines`` consecutive lines are compared across the whole corpus. The first
    occurrence, ordered by id and then line number, is kept. All lines covered by later occurrences
    are removed, even within the same document. Lines are trimmed before comparison. Blank lines are
    skipped when building windows and are only dropped from inside a removed window. Spans use
    zero-based line numbers.

    Null or empty text has no lines and, like any text shorter than a window, is left unchanged.
    Long texts are not truncated. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text count as one document and all get the same result. Empty
    input returns an empty result.
    """
    return _with_removed_spans(docs, window_lines).select(
        "doc_id",
        F.col("kept").alias("text"),
        F.size(_lines(F.col("row.text").cast("string"))).cast("long").alias("n_lines"),
        total_span_length(spans_or_empty("removed")).alias("n_removed"),
        spans_or_empty("removed").alias("removed"),
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return all rows and columns, with ``text`` cleaned as in :func:`find_repeated_lines`."""
    cleaned_row = F.col("row").withField("text", F.col("kept")).alias("row")
    return _with_removed_spans(docs, window_lines).select(cleaned_row).select("row.*")
