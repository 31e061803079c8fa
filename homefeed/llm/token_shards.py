"""Store a tokenized corpus as binary shards, each compressed with a Re-Pair grammar.

The output directory contains ``shards/*.rpr``, each a sequence of shards, and the Parquet table
``manifest`` with one row per shard. Each task attempt writes a uniquely named file and only files
in the manifest are read, so failed or retried tasks are safe. The shard layout (little-endian) is:

===========  ============================================================================
header       ``RPR1``; bytes per symbol; terminal, rule, document and symbol counts
alphabet     u32 per terminal: its token id
rules        two symbols per rule
lengths      u32 per rule: its expanded length in tokens
seek points  i64 per 256 symbols: the number of preceding tokens
end offsets  i64 per document: its exclusive end token offset within the shard
doc ids      i64 per document, then a null mask with one byte per document (1 if null)
symbols      the compressed sequence
===========  ============================================================================

Seek points and rule lengths map any token position to a short range of symbols, so a span can be
decoded without reading or decompressing the whole shard.
"""

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homefeed.llm.arrays import (
    Batches,
    iter_rows,
    lengths_to_offsets,
    pack_binary,
    iter_text_chunks,
    to_utf8_bytes,
)
from homefeed.llm.grammar import Grammar, compress
from homefeed.llm.tables import doc_id, small_arrow_batches, text_or_empty
from homefeed.llm.tokenizing import CachingEncoder
from homefeed.sources.raw_files import open_filesystem
from homefeed.storage.paths import Location, escape_glob
from homefeed.storage.scratch import stage

_MAGIC = b"RPR1"
_HEADER_FORMAT = "<4s5I"
_SYMBOLS_PER_SEEK_POINT = 256
# Token positions are bucketed into chunks of this size so spans can be equi-joined to shards.
_TOKENS_PER_CHUNK = 2**20

_MANIFEST_SCHEMA = (
    "part long, file string, offset long, n_bytes long, start long, n_tokens long, "
    "n_documents long, n_rules long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents into shards.

    Attributes:
        end_id: end-of-document token id appended to every document.
        shard_bytes: target input text size per shard, accurate to within one document.
        min_count: minimum number of pairs a rule must replace. Below four, a rule costs more
            space than it saves.
        min_gain: compression stops after a pass that saves no more than this fraction.
    """

    end_id: int = 0
    shard_bytes: int = 2 * 2**20
    min_count: int = 4
    min_gain: float = 0.02


def _serialize_shard(
    grammar: Grammar, symbols: np.ndarray, doc_ids: pa.Array, end_offsets: np.ndarray
) -> bytes:
    n_terminals = len(grammar.alphabet)
    symbol_dtype = f"<u{symbols.itemsize}"
    counts = (n_terminals, len(grammar.rules), len(end_offsets), len(symbols))
    sections = (
        grammar.alphabet.astype("<u4"),
        grammar.rules.astype(symbol_dtype),
        grammar.lengths[n_terminals:].astype("<u4"),
        lengths_to_offsets(grammar.lengths.take(symbols))[
            :-1:_SYMBOLS_PER_SEEK_POINT
        ].astype("<i8"),
        end_offsets.astype("<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        symbols.astype(symbol_dtype),
    )
    header = struct.pack(_HEADER_FORMAT, _MAGIC, symbols.itemsize, *counts)
    return b"".join([header, *(section.tobytes() for section in sections)])


class ShardReader:
    """Reader for a single shard in an open file. Data loaders can use it without Spark."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file = file
        file.seek(offset)
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, width, n_terminals, n_rules, n_docs, n_symbols = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError(f"no token shard starts at byte {offset}")
        self._symbol = np.dtype(f"<u{width}")
        self._symbol_count = n_symbols
        alphabet = self._read("<u4", n_terminals)
        rules = self._read(self._symbol, 2 * n_rules).reshape(n_rules, 2)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.uint32), self._read("<u4", n_rules)]
        )
        self.grammar = Grammar(alphabet, rules, lengths)
        self._marks = self._read("<i8", -(-n_symbols // _SYMBOLS_PER_SEEK_POINT))
        self.offsets = np.concatenate([[0], self._read("<i8", n_docs)])
        self.doc_ids = pa.array(self._read("<i8", n_docs), mask=self._read("?", n_docs))
        self._symbols_at = file.tell()

    def _read(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(np.dtype(dtype).itemsize * count), dtype, count
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, end)``, decoding only the enclosing symbols."""
        seek_idx = int(np.searchsorted(self._marks, start, "right")) - 1
        symbol_start = seek_idx * _SYMBOLS_PER_SEEK_POINT
        symbol_end = min(
            int(np.searchsorted(self._marks, end)) * _SYMBOLS_PER_SEEK_POINT,
            self._symbol_count,
        )
        self._file.seek(self._symbols_at + symbol_start * self._symbol.itemsize)
        ids = self.grammar.expand(self._read(self._symbol, symbol_end - symbol_start))
        return ids[start - self._marks[seek_idx] : end - self._marks[seek_idx]].astype(
            "<u4", copy=False
        )


def _write_shards(
    root: str, tokenizer: Broadcast, packing: PackingConfig, batches: Batches
) -> Batches:
    chunks = iter_text_chunks(batches, packing.shard_bytes)
    if (first_chunk := next(chunks, None)) is None:
        return
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = CachingEncoder(tokenizer.value["definition"])
    partition_id = TaskContext.get().partitionId()
    file_name = f"shards/tokens-{partition_id:05d}-{uuid.uuid4().hex}.rpr"
    start = 0
    with open_filesystem(root).open_output_stream(file_name) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = tokenizer.value["encoder"].encode(
                to_utf8_bytes(chunk["text"])
            )
            ids = np.insert(ids, offsets[1:], packing.end_id)
            end_offsets = offsets[1:] + np.arange(1, len(offsets))
            grammar, symbols = compress(ids, packing.min_count, packing.min_gain)
            shard = _serialize_shard(grammar, symbols, chunk["doc_id"], end_offsets)
            entry = {
                "part": partition_id,
                "file": file_name,
                "offset": file.tell(),
                "n_bytes": len(shard),
            }
            entry |= {"start": start, "n_tokens": len(ids), "n_documents": len(chunk)}
            file.write(shard)
            start += len(ids)
            yield pa.RecordBatch.from_pylist([entry | {"n_rules": len(grammar.rules)}])


def _open_shards(
    root: str, batches: Batches
) -> Iterator[tuple[dict[str, pa.Scalar], ShardReader]]:
    fs = open_filesystem(root)
    for entry in iter_rows(batches):
        with fs.open_input_file(entry["file"].as_py()) as file:
            yield entry, ShardReader(file, entry["offset"].as_py())


def _read_documents(root: str, batches: Batches) -> Batches:
    for entry, shard in _open_shards(root, batches):
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": entry["start"].as_py() + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": pack_binary(shard.ids(0, shard.offsets[-1]), shard.offsets),
            }
        )


def _read_token_ranges(root: str, batches: Batches) -> Batches:
    for token_range, shard in _open_shards(root, batches):
        ids = shard.ids(token_range["first"].as_py(), token_range["last"].as_py())
        key_cols = {
            name: [token_range[name]] for name in ("start", "end", "shard_start")
        }
        yield pa.record_batch(key_cols | {"ids": pa.array([ids.astype(np.int64)])})


@dataclass(frozen=True)
class TokenShards:
    """Token shards stored in a directory that must be accessible to all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_path: str,
        packing: PackingConfig = PackingConfig(),
    ) -> "TokenShards":
        """Tokenize the documents and write them as shards, in ascending ``doc_id`` order.

        Texts are encoded without truncation or special tokens. ``path`` must not exist.
        ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. A null or empty text yields
        only the end id, and a very long text produces an oversized shard. Rows are not
        deduplicated. Null ids sort first, and ties are broken by a hash of the text. Empty input
        produces no shards.
        """
        spark = docs_df.sparkSession
        root = Location(spark, path)
        if root.exists():
            raise FileExistsError(root.uri)
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = spark.sparkContext.broadcast({"definition": definition})
        root.child("shards").create_folder()

        sort_keys = ["doc_id", F.xxhash64("text")]
        partitioned_df = docs_df.select(doc_id(), text_or_empty()).repartitionByRange(
            *sort_keys
        )
        write_fn = partial(_write_shards, root.uri, tokenizer, packing)
        with small_arrow_batches(spark):
            shards_df = stage(
                partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
                    write_fn, _MANIFEST_SCHEMA
                )
            )
        tokenizer.destroy()

        # The unpartitioned window is safe because it only processes one row per task.
        running_total = F.sum(F.sum("n_tokens")).over(Window.orderBy("part"))
        offsets_df = shards_df.groupBy("part").agg(
            (running_total - F.sum("n_tokens")).alias("before")
        )
        manifest_df = shards_df.join(offsets_df, "part").withColumn(
            "start", F.expr("before + start")
        )
        manifest_df.drop("part", "before").write.parquet(f"{root.uri}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        """Return each shard's file, byte offset, size, first token position and content counts."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/manifest"))

    def documents(self) -> DataFrame:
        """Decode all shards to ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian u32)."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        shards_df = (
            self.manifest()
            .select("file", "offset", "start")
            .repartition(num_partitions)
        )
        read_fn = partial(_read_documents, Location(self.spark, self.path).uri)
        return shards_df.mapInArrow(
            read_fn, "doc_id long, start long, n_tokens long, ids binary"
        )

    def spans(self, spans_df: DataFrame) -> DataFrame:
        """Read the ``ids`` array for each distinct ``start`` and ``end`` using random access.

        Positions are corpus-wide token offsets, and a span may cross document and shard
        boundaries. Spans are clipped to the corpus, and empty spans are dropped.
        """

        def explode_chunk_ids(start: str, end: str) -> Column:
            first_chunk, last_chunk = (
                F.expr(f"({pos}) div {_TOKENS_PER_CHUNK}") for pos in (start, end)
            )
            return F.explode(F.sequence(first_chunk, last_chunk))

        shards_df = self.manifest().selectExpr(
            "file", "offset", "start AS shard_start", "n_tokens"
        )
        shards_df = shards_df.withColumn(
            "stretch", explode_chunk_ids("shard_start", "shard_start + n_tokens")
        )
        distinct_spans_df = spans_df.select(
            F.col("start").cast("long"), F.col("end").cast("long")
        ).distinct()
        ranges_df = (
            distinct_spans_df.where("start < end")
            .withColumn("stretch", explode_chunk_ids("start", "end"))
            .join(shards_df, "stretch")
            .withColumn("first", F.expr("greatest(start - shard_start, 0)"))
            .withColumn("last", F.expr("least(end - shard_start, n_tokens)"))
            .where(
                f"first < last AND (shard_start + first) div {_TOKENS_PER_CHUNK} = stretch"
            )
        )
        read_fn = partial(_read_token_ranges, Location(self.spark, self.path).uri)
        decoded_df = ranges_df.mapInArrow(
            read_fn, "start long, end long, shard_start long, ids array<long>"
        )
        sorted_ranges = F.sort_array(F.collect_list(F.struct("shard_start", "ids")))
        return decoded_df.groupBy("start", "end").agg(
            F.flatten(sorted_ranges["ids"]).alias("ids")
        )
