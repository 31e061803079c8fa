"""Resample a corpus to target source weights using balanced sampling.

Upsampling a source to 2.4 times its word count emits every document twice, plus a third copy with
probability 0.4. Independent draws would miss the target by many documents. The cube method instead
matches each source's target word count to within half a document, and its document count to within
two.

Each source is hash-partitioned into blocks of a few hundred documents, which run the flight phase
independently. Each block leaves at most two documents undecided. These are pooled for another
flight phase until one block per source remains for the landing phase. This distributes a source of
any size across all tasks.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.llm import cube
from homefeed.llm.tables import ROW_KEY, row_key_columns, resample_rows, text_or_empty
from homefeed.operators.columns import union_by_name
from homefeed.operators.skew import LookupTable
from homefeed.storage.scratch import stage, stage_with_metrics

_INPUT_COLUMNS = ("text", "source")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_UNDECIDED_PER_BLOCK = 2


def _sample_block(seed: int, level: int, block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is its source's only block.

    The result is deterministic and independent of row order.
    """
    block = block.sort_by([(name, "ascending") for name in ROW_KEY])
    first_key = block.select(ROW_KEY).slice(0, 1).to_pylist()[0].values()
    rng = np.random.default_rng(
        [(value or 0) % 2**64 for value in (seed, level, *first_key)]
    )
    sizes = block["size"].to_numpy()
    probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", [probabilities]
    )


@dataclass(frozen=True)
class Mixture:
    """Target proportions for the sources of a corpus, measured in words.

    Words are split on ASCII whitespace. Null or blank text has size 0 and is sampled normally; long
    texts are never truncated. A null source is treated as a source of its own. Sources with no
    words or no positive weight are excluded. Copies are distributed evenly across rows with the
    same id, source and text, and ids may be null or duplicated. Empty input returns an empty
    result. The sample is deterministic regardless of input partitioning.

    Attributes:
        weights: ``source`` and ``weight`` columns. Weights of duplicate sources are summed.
        share: output size as a multiple of the corpus's total word count.
        max_repeats: maximum copies of a document. A capped source's shortfall is redistributed
            across the other sources by weight.
        seed: random seed for sampling.
        block_size: approximate number of documents per flight-phase block.
    """

    weights: DataFrame
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.block_size < 2 * _MAX_UNDECIDED_PER_BLOCK
        ):
            raise ValueError(
                "needs a share of 0, one repeat and blocks of four at least"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        row_index = F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("nth")
        exploded = self._decisions(docs).select("*", row_index)
        copies_per_row = F.expr("(copies + nth) div rows").alias("copies")
        return exploded.select(
            "doc_id", "source", "size", "source_size", "target", copies_per_row
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with one row per sampled copy and all input columns."""
        return resample_rows(docs, self._decisions(docs), _INPUT_COLUMNS)

    def _targets(self, units: DataFrame) -> DataFrame:
        """Compute each source's ``source_size``, ``target`` word count and number of ``blocks``."""
        sizes = units.groupBy("source").agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.ceil(F.count("*") / self.block_size).alias("blocks"),
        )
        weights = self.weights.groupBy(F.col("source").cast("string").alias("weighed"))
        weights = weights.agg(F.sum(F.col("weight").cast("double")).alias("weight"))
        sources = sizes.join(weights, F.equal_null("source", "weighed"), "left")
        sources, metrics = stage_with_metrics(
            sources.withColumn("weight", F.expr("greatest(nanvl(weight, 0D), 0D)")),
            words=F.coalesce(F.sum("source_size"), F.lit(0)),
        )

        # Water-filling: raise the words per unit of weight until no more sources hit their cap.
        max_words = F.col("source_size") * self.max_repeats
        words_per_weight = 0.0
        while True:
            is_capped = max_words <= F.col("weight") * words_per_weight
            capped_words, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, max_words)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            remaining_words = self.share * metrics["words"] - (capped_words or 0)
            if (
                not uncapped_weight
                or remaining_words / uncapped_weight <= words_per_weight
            ):
                break
            words_per_weight = remaining_words / uncapped_weight
        target = F.least(max_words.cast("double"), F.col("weight") * words_per_weight)
        return sources.select("source", "source_size", "blocks", target.alias("target"))

    def _fly(self, units: DataFrame, level: int) -> DataFrame:
        """Hash-partition each source's sampling units into blocks and sample each block."""
        seed = self.seed

        def sample_group(block: pa.Table) -> pa.Table:
            return _sample_block(seed, level, block)

        block_hash = F.xxhash64(F.lit(seed), F.lit(level), *ROW_KEY)
        bucketed = units.withColumn("block", F.pmod(block_hash, "blocks"))
        blocks = bucketed.groupBy("source", "block")
        return stage(blocks.applyInArrow(sample_group, bucketed.schema.toNullable()))

    def _decisions(self, docs: DataFrame) -> DataFrame:
        """Return the number of input ``rows`` and total output ``copies`` for each row key."""
        word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
        doc_sizes = docs.select(
            *row_key_columns(_INPUT_COLUMNS),
            F.col("source").cast("string"),
            word_count.alias("size")
        )
        units = stage(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        targets = LookupTable(self._targets(units), ["source"])
        max_blocks = targets.table.agg(F.max("blocks")).first()[0] or 1

        expected_copies = F.col("rows") * F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0.0)
        )
        undecided = targets.join(units).withColumns(
            {
                "copies": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
            }
        )
        decided = []
        for level in count():
            sampled = self._fly(undecided, level)
            decided.append(sampled.where("chance IN (0, 1)"))
            if max_blocks == 1:
                break
            max_blocks = math.ceil(
                max_blocks * _MAX_UNDECIDED_PER_BLOCK / self.block_size
            )
            next_block_count = F.ceil(
                F.col("blocks") * _MAX_UNDECIDED_PER_BLOCK / self.block_size
            )
            undecided = sampled.where("chance NOT IN (0, 1)").withColumn(
                "blocks", next_block_count
            )
        return union_by_name(decided).withColumn(
            "copies", F.expr("copies + bigint(chance)")
        )
