"""Detect benchmark text in a training corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: each row is a segment holding the
posting lists for a few megabytes of text. Building and searching therefore shuffle no postings, and
frequent words or passages are spread across all tasks. Build the index once and reuse it for each
new benchmark.

Matching is case-insensitive for ASCII letters. A word is a run of ASCII letters, digits and
non-ASCII characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.arrays import (
    Batches,
    iter_rows,
    iter_text_chunks,
    unpack_binary,
    to_utf8_bytes,
)
from homefeed.llm.postings import (
    IndexSegment,
    build_postings,
    split_words,
    build_windows,
)
from homefeed.llm.spans import merge_spans, spans_or_empty, total_span_length
from homefeed.llm.tables import (
    ROW_KEY,
    wrap_rows,
    row_key_columns,
    text_or_empty,
    write_large_rows,
)
from homefeed.operators.columns import union_by_name
from homefeed.operators.skew import LookupTable
from homefeed.storage.paths import escape_glob
from homefeed.storage.scratch import new_scratch_path

_SEGMENT_SCHEMA = (
    "doc_id array<long>, row_hash array<long>, n_words array<long>, "
    "terms array<string>, counts binary, positions binary"
)
_MATCH_SCHEMA = "segment long, place int, doc_id long, row_hash long, item_id string, start long, end long"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching benchmark items.

    Attributes:
        window: number of consecutive item words that must match. Shorter items must match in full.
        slop: total number of other words allowed between them. 0 requires an exact phrase match.
        block_bytes: size of the blocks in which the benchmark is broadcast, to within one item. The
            index is scanned once per block. Does not affect the results.
    """

    window: int = 10
    slop: int = 0
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if self.window < 1 or self.slop < 0:
            raise ValueError(
                "a window needs a word at least, and the slop cannot be negative"
            )


def _build_segments(segment_bytes: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, segment_bytes):
        terms, words, offsets = split_words(to_utf8_bytes(chunk["text"]))
        counts, positions = build_postings(words)
        arrays = {name: chunk[name] for name in ROW_KEY}
        arrays |= {"n_words": pa.array(np.diff(offsets)), "terms": terms}
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
        yield pa.record_batch(
            list_columns
            | {"counts": [counts.tobytes()], "positions": [positions.tobytes()]}
        )


def _search_segments(
    block: Broadcast, search: SearchConfig, batches: Batches
) -> Batches:
    item_ids = pa.array([item_id for item_id, _ in block.value], pa.string())
    windows = build_windows([text for _, text in block.value], search.window)
    for row in iter_rows(batches):
        counts = unpack_binary(row["counts"], "<u4")
        positions = unpack_binary(row["positions"], "<u4")
        segment = IndexSegment(
            row["terms"].values, counts, positions, row["n_words"].values.to_numpy()
        )
        item_indices, starts, ends = segment.search(windows, search.slop).T
        doc_indices = segment.document_at(starts)
        yield pa.record_batch(
            {
                "segment": pa.repeat(row["segment"], len(doc_indices)),
                "place": doc_indices.astype(np.int32),
                **{name: row[name].values.take(doc_indices) for name in ROW_KEY},
                "item_id": item_ids.take(item_indices),
                "start": starts - segment.document_offsets[doc_indices],
                "end": ends - segment.document_offsets[doc_indices],
            }
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield the benchmark items in blocks. An empty benchmark yields one empty block."""
    block, size = [], 0
    items_df = benchmark.select(text_or_empty("item_id"), text_or_empty())
    for item_id, text in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text.encode()))
        size += 1 + sum(map(len, block[-1]))
    yield block


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of the positions of every word in a corpus.

    Each corpus row is a document, even if its id is null or duplicated. A null or empty text has no
    words, and a very long text enlarges its segment. In a benchmark (``item_id``, ``text``), rows
    that share an id form one item, a null id is treated as the empty string, and a text without
    words matches nothing. Either table may be empty.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 2 * 2**20
    ) -> "PositionalIndex":
        """Index every word of every document and write the index to a new directory."""
        texts_df = docs.select(*row_key_columns(), text_or_empty())
        segments_df = texts_df.mapInArrow(
            partial(_build_segments, segment_bytes), _SEGMENT_SCHEMA
        )
        with_ids_df = segments_df.withColumn("segment", F.monotonically_increasing_id())
        return cls(write_large_rows(with_ids_df, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(escape_glob(path)))

    def matches(
        self, benchmark: DataFrame, search: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return the matched spans, merging overlapping window matches per item and document.

        Each row has ``doc_id``, ``item_id``, and the zero-based word offsets ``start`` and ``end``
        (exclusive). The remaining columns distinguish documents that share an id.
        """
        sc = self.segments.sparkSession.sparkContext
        blocks = map(
            sc.broadcast, _iter_benchmark_blocks(benchmark, search.block_bytes)
        )
        search_fns = [partial(_search_segments, block, search) for block in blocks]
        return union_by_name(
            [self.segments.mapInArrow(fn, _MATCH_SCHEMA) for fn in search_fns]
        )

    def contamination(
        self, benchmark: DataFrame, search: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return each document's ``n_words``, matched ``spans``, ``n_hit`` and sorted ``item_ids``."""
        hits = self.matches(benchmark, search).groupBy("segment", "place")
        hits = hits.agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        ).withColumn("spans", merge_spans(F.col("spans")))
        exploded_docs = F.posexplode(F.arrays_zip("doc_id", "n_words")).alias(
            "place", "document"
        )
        documents_df = self.segments.select("segment", exploded_docs)
        return documents_df.join(hits, ["segment", "place"], "left").select(
            "document.*",
            spans_or_empty("spans").alias("spans"),
            total_span_length(spans_or_empty("spans")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "index"))
    contaminated_keys = LookupTable(
        index.matches(benchmark, search).select(*ROW_KEY).distinct(), ROW_KEY
    )
    return contaminated_keys.join(wrap_rows(docs), "left_anti").select("row.*")
