"""Queries that run the operators on the ``documents``, ``benchmark`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.decontamination import PositionalIndex
from homefeed.llm.language_id import LanguageFilters
from homefeed.llm.language_model import LanguageModel
from homefeed.llm.line_dedup import find_repeated_lines
from homefeed.llm.mixing import Mixture
from homefeed.llm.simhash import SimHash
from homefeed.llm.token_shards import TokenShards
from homefeed.llm.warc import WebArchive
from homefeed.operators.windows import GroupWindow
from homefeed.sources.tables import read_table
from homefeed.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold when ids are hashed into ``folds``."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(2))


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select(
        F.col("source").cast("string"), F.lit(0).alias("all")
    ).distinct()
    rank_window = GroupWindow(
        ["all"], [F.isnull("source"), "source"], running={"nth": F.lit(1)}
    )
    return rank_window.apply(sources).selectExpr(
        "source", "(nth - 1) % 3 + 1 AS weight"
    )


def write_and_verify_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, decode them, and return each document's offset, length and checksum.

    ``output`` defaults to a scratch directory and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shards = TokenShards.write(
        docs, output or new_scratch_path(docs.sparkSession, "tokens"), tokenizer_path
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_checksums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the documents through grammar-compressed token shards and return checksums."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"), output)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, output or new_scratch_path(spark, "index"))
    return index.contamination(read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that already appeared earlier in the corpus."""
    cleaned = find_repeated_lines(read_table(spark, data_dir, "documents"))
    n_passages = F.size("removed").cast("long").alias("n_passages")
    return cleaned.select("doc_id", "n_lines", "n_removed", n_passages, "text")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a web archive and read each one back through the archive's index."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, output or new_scratch_path(spark, "archive"))
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = archive.read(archive.captures_of_pages(pages))
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document when mixing by :func:`build_cyclic_weights`."""
    docs = read_table(spark, data_dir, "documents")
    plan = Mixture(build_cyclic_weights(docs)).plan(docs)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7)
    model = LanguageModel.train(
        docs.where(~is_held_out), output or new_scratch_path(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4)
    predictions = LanguageFilters.train(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
