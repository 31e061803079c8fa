"""Shared streaming utilities: file sources, exactly-once batch processing and keyed upserts."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homefeed.operators.columns import nan_as_null
from homefeed.operators.dedup import keep_last
from homefeed.schema import FEED_TYPES, to_ddl_schema
from homefeed.session import MAX_GROUP_ROWS
from homefeed.storage.paths import escape_glob
from homefeed.storage.scratch import scratch_scope
from homefeed.storage.store import TableStore

# Bounds on the number of delta batches a bucket accumulates before it is compacted.
MIN_PENDING_BATCHES = 4
MAX_PENDING_BATCHES = 32


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] = tuple(FEED_TYPES),
) -> DataFrame:
    """Stream the Parquet files of a merged feed as they arrive in ``folder``."""
    reader = spark.readStream.schema(
        to_ddl_schema({name: FEED_TYPES[name] for name in columns})
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_as_null(reader.parquet(escape_glob(folder)))


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None = None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint in ``checkpoint_dir``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such
    as ``"10 minutes"``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_store_updates(
    stream_df: DataFrame,
    output: str,
    update_fn: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each batch exactly once to the store at ``output``.

    A batch's changes are committed atomically with its ID. When Spark replays a batch after a
    failure, the earlier attempt either had no effect or was committed, and the replay is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        if batch_id > store.marks.get("batch", -1):
            with scratch_scope(batch_df.sparkSession):
                update_fn(store, batch_df)
            store.commit(batch=batch_id)

    return (
        create_checkpointed_writer(stream_df, f"{output}/_checkpoint", every)
        .foreachBatch(process_batch)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table holding the latest record per key.

    To avoid a full scan or rewrite per batch, keys are hashed into buckets that each fit in one
    task, and a batch touches only the buckets containing its keys. Batches are appended as deltas,
    and a bucket is compacted once its deltas outgrow its base data. The table is rebucketed only
    after it has at least doubled in size, and the bucket count is always a power of two.

    ``merge`` reduces records to one per key and must be independent of their order.
    """

    name: str
    keys: Sequence[str]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame] = keep_last

    def upsert(self, store: TableStore, records: DataFrame) -> None:
        """Insert new keys and update existing ones, ignoring records older than the stored one."""
        store.append(self.name, self.merge(records, self.keys), self._bucket(store))
        part_sizes = store.part_sizes(self.name)
        required_buckets = sum(map(sum, part_sizes.values())) / MAX_GROUP_ROWS.get(
            store.spark
        )
        if required_buckets > self._bucket_count(store):
            store.marks[f"{self.name}_buckets"] = 2 ** math.ceil(
                math.log2(required_buckets) + 1
            )
            store.replace(self.name, self.read(store), self._bucket(store))
        elif buckets_to_compact := [
            bucket for bucket, sizes in part_sizes.items() if _needs_compaction(*sizes)
        ]:
            buckets_to_compact = (
                buckets_to_compact if self._bucket_count(store) > 1 else None
            )
            compacted_df = self.merge(
                store.read(self.name, buckets_to_compact), self.keys
            )
            store.replace(
                self.name, compacted_df, self._bucket(store), buckets_to_compact
            )

    def read(self, store: TableStore, among: DataFrame | None = None) -> DataFrame:
        """Read one row per key, optionally only for the non-null keys present in ``among``.

        ``among`` should be materialized, as it may be scanned more than once.
        """
        bucket_ids = None
        if among is not None and self._bucket_count(store) > 1:
            bucket_ids = [
                row[0] for row in among.select(self._bucket(store)).distinct().collect()
            ]
        df = store.read(self.name, bucket_ids)
        if among is not None:
            df = df.join(among.select(*self.keys), list(self.keys), "left_semi")
        is_compacted = all(
            len(sizes) == 1 for sizes in store.part_sizes(self.name).values()
        )
        return df if is_compacted else self.merge(df, self.keys)

    def _bucket_count(self, store: TableStore) -> int:
        return store.marks.get(f"{self.name}_buckets", 1)

    def _bucket(self, store: TableStore) -> Column | None:
        num_buckets = self._bucket_count(store)
        return F.pmod(F.xxhash64(*self.keys), num_buckets) if num_buckets > 1 else None


def _needs_compaction(base_size: int, *delta_sizes: int) -> bool:
    return len(delta_sizes) >= (
        MIN_PENDING_BATCHES if sum(delta_sizes) > base_size else MAX_PENDING_BATCHES
    )
