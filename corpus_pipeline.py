"""Pipeline that turns raw documents into training tokens using the ``homefeed.llm`` operators.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
See each stage's operator for how it handles nulls, empty or long texts, duplicate rows, empty
tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from homefeed.llm.decontamination import drop_contaminated
from homefeed.llm.language_id import LanguageFilters
from homefeed.llm.mixing import Mixture
from homefeed.llm.queries import build_cyclic_weights, held_out, write_and_verify_tokens
from homefeed.llm.simhash import SimHash
from homefeed.session import build_session
from homefeed.sources.tables import read_table
from homefeed.storage.paths import escape_glob
from homefeed.storage.scratch import new_scratch_path, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    return LanguageFilters.train(docs.where(~held_out(folds=4))).keep_recognised(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster."""
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears up to three times, with its original id."""
    return Mixture(build_cyclic_weights(docs)).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token shards, then read back each row's location, length and checksum."""
    return write_and_verify_tokens(docs, output)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing shards to ``output`` if set.

    Each intermediate result is materialized as Parquet, and the stage's scratch tables are freed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, transform in transform_stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            transform(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(escape_glob(path))
    return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and show the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    result_df = run(build_session("corpus pipeline"), args.data, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
