"""Near-duplicate detection using SimHash and exact search in vantage-point trees.

Text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including duplicates, is
hashed with XXH64 (seed 42), and a fingerprint bit is set if more than half of the hashes have it
set. Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero,
which is matched like any other value.

Fingerprints are deduplicated before the search, so any number of copies is a single point. The top
levels of the tree partition them into shards, and each shard builds its own subtree locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.llm.arrays import (
    Batches,
    iter_rows,
    iter_text_chunks,
    unpack_binary,
    to_utf8_bytes,
)
from homefeed.llm.tables import ROW_KEY, row_key_columns, resample_rows, text_or_empty
from homefeed.llm.vantage_tree import (
    Branch,
    VantageTree,
    find_close_pairs,
    route_to_leaves,
    build_tree,
)
from homefeed.operators.components import merge_connected_components
from homefeed.operators.skew import LookupTable
from homefeed.storage.scratch import stage, stage_with_count

_SEED = 42
_CHUNK_BYTES = 2**20
_VOTES_PER_BATCH = 2**15
_FINGERPRINTS_PER_BATCH = 2**21
_SAMPLE_PER_SHARD = 48
_MIN_SHARD_SIZE = 200


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    joined_shingles = map(b" ".join, shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, joined_shingles, repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in to_utf8_bytes(chunk["text"])
        )
        column = pa.array(np.frombuffer(fingerprints, "<i8"))
        yield chunk.select(ROW_KEY).append_column("fingerprint", column)


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into larger batches that still fit in task memory."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _FINGERPRINTS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _route_to_shards(tree: Broadcast, radius: int, batches: Batches) -> Batches:
    for fingerprints in _coalesce_arrays(
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    ):
        records = [
            {"shard": f"{leaf:x}", "visiting": is_visitor, "prints": subset.tobytes()}
            for leaf, branch in route_to_leaves(tree.value, fingerprints, radius)
            for is_visitor, subset in (
                (False, branch.residents),
                (True, branch.visitors),
            )
            if len(subset)
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _find_shard_pairs(records: Iterator[dict], radius: int) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``radius`` in one shard.

    The shard's own fingerprints (residents) must come first and are held in memory. Fingerprints
    replicated from other shards (visitors) are streamed against them.
    """
    residents = np.empty(0, np.uint64)
    for is_visitor, group in groupby(
        records, key=lambda record: record["visiting"].as_py()
    ):
        arrays = (unpack_binary(record["prints"], np.uint64) for record in group)
        if is_visitor:
            for visitors in _coalesce_arrays(arrays):
                yield from find_close_pairs(
                    Branch(residents, visitors), radius, pair_residents=False
                )
        else:
            residents = np.concatenate(list(arrays))
            yield from find_close_pairs(Branch(residents), radius, pair_residents=True)


def _filter_spanning_edges(pair_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Use union-find to drop pairs that are already connected through earlier pairs."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def try_union(pair: list[int]) -> bool:
        lower, higher = sorted(map(find_root, pair))
        parents[higher] = lower
        return lower != higher

    for pairs in pair_batches:
        yield pairs[[try_union(pair) for pair in pairs.tolist()]]


def _search(radius: int, spanning: bool, batches: Batches) -> Batches:
    for _, records in groupby(
        iter_rows(batches), key=lambda record: record["shard"].as_py()
    ):
        pair_batches = _find_shard_pairs(records, radius)
        for pairs in _coalesce_arrays(
            _filter_spanning_edges(pair_batches) if spanning else pair_batches
        ):
            signed = pairs.view(np.int64)
            yield pa.record_batch({"a": signed.min(axis=1), "b": signed.max(axis=1)})


@dataclass(frozen=True)
class SimHash:
    """Computes SimHash fingerprints and groups near-duplicate documents.

    Rows with null or duplicate ids are treated as regular documents, long texts are not truncated,
    and empty input returns an empty result.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between two matching fingerprints.
        shard_size: approximate maximum number of resident fingerprints per shard.
        max_sample: maximum number of fingerprints sampled to build the top of the tree. Like
            ``shard_size``, it only affects shard balance; every pair is found with any tree.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1_000_000
    max_sample: int = 4_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 64:
            raise ValueError(
                "a shingle needs a word at least, and a distance is 0 to 64 bits"
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each document's row key and 64-bit ``fingerprint``, stored as a long."""
        return docs.select(*row_key_columns(), text_or_empty()).mapInArrow(
            partial(_fingerprint_batches, self.shingle_words),
            "doc_id long, row_hash long, fingerprint long",
        )

    def pairs(self, fingerprints: DataFrame, *, spanning: bool = False) -> DataFrame:
        """Return each pair ``a < b`` of ``fingerprint`` values within ``max_distance``, once.

        With ``spanning``, each shard omits pairs that its other pairs already connect transitively.
        """
        distinct_df, count = stage_with_count(
            fingerprints.select("fingerprint").dropna().distinct()
        )
        tree = fingerprints.sparkSession.sparkContext.broadcast(
            self._top_of_tree(distinct_df, count)
        )
        route = partial(_route_to_shards, tree, self.max_distance)
        routed_df = distinct_df.mapInArrow(
            route, "shard string, visiting boolean, prints binary"
        )
        # The search is compute-heavy for its input size, so Spark must not coalesce its partitions.
        sharded_df = routed_df.repartition(len(tree.value) + 1, "shard")
        sorted_df = sharded_df.sortWithinPartitions("shard", "visiting")
        return sorted_df.mapInArrow(
            partial(_search, self.max_distance, spanning), "a long, b long"
        )

    def _top_of_tree(self, distinct_df: DataFrame, count: int) -> VantageTree:
        parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(count / self.shard_size),
            min(2 * parallelism, count // _MIN_SHARD_SIZE),
        )
        if num_shards <= 1:
            return {}
        sample_size = min(_SAMPLE_PER_SHARD * num_shards, self.max_sample)
        sample_df = distinct_df.where(
            F.pmod(F.xxhash64("fingerprint"), count) < sample_size
        ).limit(sample_size)
        sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
        return build_tree(sample, leaf_size=math.ceil(len(sample) / num_shards))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's row key, ``fingerprint``, ``component_id`` and ``is_first``.

        ``component_id`` is the minimum id in the connected component, and is null only if all its
        ids are null. ``is_first`` flags the document with that id, along with its exact duplicates.
        Ties are broken by the lowest row hash.
        """
        fingerprints = stage(self.fingerprints(docs))
        edges = self.pairs(fingerprints, spanning=True)
        components = merge_connected_components(
            fingerprints.withColumn("group", F.col("fingerprint")), "group", edges
        )
        components = stage(components)
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
        representatives = components.groupBy("group").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
        representatives = representatives.where("n > 1").selectExpr(
            "group", "first.doc_id AS first_id", "first.row_hash AS first_hash"
        )
        joined = LookupTable(representatives, ["group"]).join(components, "left")
        return joined.selectExpr(
            *ROW_KEY,
            "fingerprint",
            "coalesce(first_id, doc_id) AS component_id",
            "first_hash IS NULL OR (first_id <=> doc_id AND first_hash = row_hash) AS is_first",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the first row of each near-duplicate group, with all its columns."""
        by_row_key = self.groups(docs).groupBy(
            *ROW_KEY, F.col("is_first").cast("long").alias("copies")
        )
        return resample_rows(docs, by_row_key.agg(F.count("*").alias("rows")))
