"""Incrementally ingest export files from a landing folder into each feed's current records.

Spark's file source skips empty files and folders such as ``_resent``, and tracks every path in a
single JVM. The stream here is therefore only a trigger: each micro-batch runs a distributed
listing of the folder tree.

A ledger of processed files is committed together with their records, so no file is ingested twice.
Files must arrive atomically: write them under another name or elsewhere, then move them into place.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.operators.columns import add_absent_columns
from homefeed.operators.dedup import keep_last_with_count
from homefeed.operators.extras import (
    drop_duplicate_headers,
    get_extra_types,
    expand_extra_columns,
    with_extra_types,
    with_inferred_types,
)
from homefeed.plans.cleaning import filter_residential_with_key
from homefeed.schema import LISTING_KEY, RECORD_TYPES
from homefeed.session import run_concurrently
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.exports import Exports, discover_exports
from homefeed.storage.scratch import new_scratch_path, scratch_scope, stage_with_count
from homefeed.storage.store import TableStore
from homefeed.streaming.runner import KeyedTable, create_checkpointed_writer

CURRENT_RECORDS = KeyedTable(
    "current_records", ["feed", LISTING_KEY], keep_last_with_count
)
# Each file is added to the ledger only once, so no deduplication is needed.
FILE_LEDGER = KeyedTable("files", ["file_path"], merge=lambda df, _keys: df)

# File paths are hashed into this many sections, whose checksums persist between batches. Like the
# ledger's bucket count, it is a power of two, so each section maps to only a few buckets.
_NUM_SECTIONS = 1024


@dataclass(frozen=True)
class ExportIngest:
    """Job that ingests the files under ``export_dir`` into the store at ``output``."""

    spark: SparkSession
    export_dir: str
    output: str
    form: ExportFormat = ExportFormat()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Ingest the available files once, or at interval ``every`` until the query is stopped.

        Progress is tracked by the ledger alone, so each run uses a fresh stream checkpoint.
        """
        trigger_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        writer = create_checkpointed_writer(
            trigger_df, new_scratch_path(self.spark, "clock"), every
        )
        return writer.foreachBatch(lambda _batch_df, _batch_id: self.sweep()).start()

    def run(self, every: str | None = None) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(every).awaitTermination()

    def sweep(self) -> None:
        """Run one batch: discover new files and commit their records.

        Only files in sections whose checksum has changed are looked up in the ledger.
        """
        store = TableStore(self.spark, self.output)
        with scratch_scope(self.spark):
            files_df = discover_exports(self.spark, self.export_dir, self.form)
            path_hash = F.xxhash64("file_path")
            section = F.pmod(path_hash, _NUM_SECTIONS)
            checksums = [0] * _NUM_SECTIONS
            for section_id, checksum in (
                files_df.groupBy(section).agg(F.bit_xor(path_hash)).collect()
            ):
                checksums[section_id] = checksum
            previous_checksums = store.marks.get("listing", [0] * _NUM_SECTIONS)
            changed_sections = [
                i for i in range(_NUM_SECTIONS) if checksums[i] != previous_checksums[i]
            ]
            if changed_sections or FILE_LEDGER.name not in store:
                self._take_in(store, files_df.where(section.isin(changed_sections)))
                store.commit(listing=checksums)

    def current_records(self) -> DataFrame:
        """Return the latest residential record per feed and key.

        Records are ordered by file path and position, not by arrival time.
        """
        store = TableStore(self.spark, self.output)
        extra_types = get_extra_types(
            with_inferred_types(store.read(CURRENT_RECORDS.name))
        )
        return expand_extra_columns(
            drop_duplicate_headers(
                with_extra_types(CURRENT_RECORDS.read(store), extra_types)
            )
        )

    def files(self) -> DataFrame:
        """Return every processed file with its ``status``: loaded, or the failure reason."""
        return FILE_LEDGER.read(TableStore(self.spark, self.output))

    def _take_in(self, store: TableStore, files_df: DataFrame) -> None:
        """Ingest the files that are not yet in the ledger."""
        is_first_batch = FILE_LEDGER.name not in store
        if not is_first_batch:
            files_df = files_df.join(
                FILE_LEDGER.read(store, among=files_df), "file_path", "left_anti"
            )
        files_df, new_file_count = stage_with_count(files_df)
        if not (new_file_count or is_first_batch):
            return
        exports = Exports(files_df, self.export_dir, self.form)
        upserts = [lambda: FILE_LEDGER.upsert(store, exports.files().drop("header"))]
        if exports.loaded_count or is_first_batch:
            upserts.append(
                lambda: CURRENT_RECORDS.upsert(store, _extract_keyed_records(exports))
            )
        run_concurrently(store.spark, *upserts)


def _extract_keyed_records(exports: Exports) -> DataFrame:
    return filter_residential_with_key(
        add_absent_columns(exports.typed(), RECORD_TYPES)
    )
