"""Language identification with bit-sliced Bloom filters of byte n-grams.

A language's *profile* is the set of its characteristic n-grams. Profiles are stored as bit-sliced
Bloom filters that share hash functions, so one lookup returns a bitmask of all languages containing
an n-gram. A text's hits are counted per language and corrected for the false positives expected
from each filter's fill ratio. The language with the highest corrected count is predicted.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.llm.arrays import (
    Batches,
    sliding_uint64,
    lengths_to_offsets,
    splitmix64,
    iter_text_chunks,
    to_utf8_bytes,
)
from homefeed.llm.tables import doc_id, text_or_empty
from homefeed.operators.skew import LookupTable
from homefeed.storage.scratch import stage

UNDETERMINED = "und"

_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_COUNT_CHUNK_BYTES = 2**21
_PREDICT_CHUNK_BYTES = 2**17
_NUM_HASH_FUNCTIONS = 2
_SLOTS_PER_NGRAM = 12
# Row m holds the unpacked bits of byte value m.
_MASK_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training language profiles.

    Attributes:
        gram_bytes: n-gram lengths in bytes, each at most 8.
        sample_per_language: approximate cap on distinct labelled texts per language, applied by
            hash-based sampling. Sampled texts are deduplicated and read in full.
        min_frequency: minimum relative frequency of an n-gram within a language for inclusion in
            its profile. A profile therefore has at most ``1 / min_frequency`` n-grams.
        min_dominance: minimum ratio of that frequency to the n-gram's highest frequency in any
            language. Filters out quotations, boilerplate and mislabelled texts.
        max_filter_bytes: maximum combined size of all filters. At this limit, more languages cause
            more false positives, which the counts are corrected for.
    """

    gram_bytes: Sequence[int] = (3, 4, 5)
    sample_per_language: int = 10_000
    min_frequency: float = 1e-6
    min_dominance: float = 0.3
    max_filter_bytes: int = 2**26


def _extract_ngrams(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the integer-encoded n-grams of all texts and their count per text."""
    lowercased = to_utf8_bytes(pc.utf8_lower(texts))
    normalized = [
        b" ".join([b"", *text.translate(_LETTER_TRANSLATION_TABLE).split(), b""])
        for text in lowercased
    ]
    offsets = lengths_to_offsets(map(len, normalized))
    byte_windows = np.ascontiguousarray(
        sliding_uint64(b"".join(normalized))[: offsets[-1]]
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    for length in lengths:
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        yield byte_windows[remaining_bytes >= length] & (2 ** (8 * length) - 1), counts


def _slots(grams: np.ndarray, slot_count: int) -> list[np.ndarray]:
    hashes = splitmix64(grams).view(np.int64)
    return [hashes >> 32 * i & (slot_count - 1) for i in range(_NUM_HASH_FUNCTIONS)]


def _count_ngrams(lengths: Sequence[int], batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks([language_batch], _COUNT_CHUNK_BYTES):
                for grams, _ in _extract_ngrams(chunk["text"], lengths):
                    grams, counts = np.unique(grams.view(np.int64), return_counts=True)
                    languages = pa.repeat(language, len(grams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": grams, "n": counts}
                    )


def _build_bloom_filters(profiles_df: DataFrame, slot_count: int) -> DataFrame:
    def build_filter(profile: pa.Table) -> pa.Table:
        bits = np.zeros(slot_count, bool)
        for slots in _slots(profile["gram"].to_numpy().view(np.uint64), slot_count):
            bits[slots] = True
        return pa.table(
            {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    return profiles_df.groupBy("lang").applyInArrow(
        build_filter, "lang string, bits binary"
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts per language. Duplicates do not affect the sample."""
    text_counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    is_sampled = F.pmod(F.xxhash64("lang", "text"), "texts") < sample_size
    return (
        LookupTable(text_counts_df, ["lang"])
        .join(labelled_df)
        .where(is_sampled)
        .select("lang", "text")
        .distinct()
    )


def _build_profiles(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return each profile's ``lang`` and ``gram`` rows, with the language's ``total`` n-gram count."""
    sample_df = _sample_per_language(labelled_df, config.sample_per_language)
    count_fn = partial(_count_ngrams, config.gram_bytes)
    counts_df = sample_df.mapInArrow(count_fn, "lang string, gram long, n long")
    counts_df = stage(counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = LookupTable(
        counts_df.groupBy("lang").agg(F.sum("n").alias("total")), ["lang"]
    )
    frequency = F.col("n") / F.col("total")
    frequent_df = totals.join(counts_df).where(frequency >= config.min_frequency)
    dominance = frequency / F.max(frequency).over(Window.partitionBy("gram"))
    dominant_df = frequent_df.withColumn(
        "typical", dominance >= config.min_dominance
    ).where("typical")
    return dominant_df.select("lang", "gram", "total")


def _estimate_match_rates(
    masks: np.ndarray, fp_rates: np.ndarray, lengths: Sequence[int], texts: pa.Array
) -> np.ndarray:
    """Estimate the fraction of each text's n-grams in each profile, correcting for false positives."""
    gram_counts = np.zeros((len(texts), 1))
    histograms = np.zeros((len(masks), len(texts) * 256))
    for grams, counts in _extract_ngrams(texts, lengths):
        gram_counts += counts[:, None]
        first_slots, second_slots = _slots(grams, masks.shape[1])
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        for histogram, group_masks in zip(histograms, masks):
            hit_masks = group_masks.take(first_slots) & group_masks.take(second_slots)
            histogram += np.bincount(bin_offsets + hit_masks, minlength=len(histogram))
    hits = np.hstack(histograms.reshape(len(masks), -1, 256) @ _MASK_TO_BITS)[
        :, : len(fp_rates)
    ]
    max_corrected_hits = gram_counts * (1 - fp_rates)
    corrected_hits = hits - gram_counts * fp_rates
    return np.divide(
        corrected_hits,
        max_corrected_hits,
        out=np.zeros_like(hits),
        where=max_corrected_hits > 0,
    )


@dataclass(frozen=True)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: labels in descending order of training text size. Ties go to the earlier label.
        gram_bytes: n-gram lengths in bytes.
        masks: one byte per group of eight languages and slot, with one bit per language.
        false_rates: the false positive rate of each language's filter.
    """

    languages: Sequence[str]
    gram_bytes: Sequence[int]
    masks: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageFilters":
        """Train on ``text`` and ``lang``, ignoring duplicates and rows where either is null."""
        labelled_df = docs.select(
            F.col("lang").cast("string"), text_or_empty()
        ).dropna()
        profiles_df = stage(_build_profiles(labelled_df, config))
        profile_sizes = profiles_df.groupBy("lang", "total").count().collect()
        languages = [
            row.lang
            for row in sorted(profile_sizes, key=lambda row: (-row.total, row.lang))
        ]

        mask_bytes = math.ceil(len(languages) / 8)
        target_slots = (
            2
            * _SLOTS_PER_NGRAM
            * max((row["count"] for row in profile_sizes), default=1)
        )
        max_slots = max(config.max_filter_bytes // max(mask_bytes, 1), 8)
        slot_count = 2 ** (min(target_slots, max_slots).bit_length() - 1)
        masks = np.zeros((mask_bytes, slot_count), np.uint8)
        fp_rates = np.zeros(len(languages))
        language_to_index = {
            language: index for index, language in enumerate(languages)
        }
        for language, packed_bits in _build_bloom_filters(
            profiles_df, slot_count
        ).collect():
            bits, index = (
                np.unpackbits(np.frombuffer(packed_bits, np.uint8)),
                language_to_index[language],
            )
            masks[index // 8] |= bits << (7 - index % 8)
            fp_rates[index] = bits.mean() ** _NUM_HASH_FUNCTIONS
        return cls(languages, config.gram_bytes, masks, fp_rates)

    def _verdict(self, docs: DataFrame) -> Column:
        broadcast_masks = docs.sparkSession.sparkContext.broadcast(self.masks)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_rates
        lengths = self.gram_bytes

        @F.arrow_udf("lang_pred string, score double, has_letter boolean")
        def identify_language(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_indices = np.full(len(texts), len(fp_rates))
            scores = np.zeros(len(texts))
            batch = pa.record_batch({"text": texts, "place": np.arange(len(texts))})
            for chunk in iter_text_chunks(
                [batch] if len(fp_rates) else [], _PREDICT_CHUNK_BYTES
            ):
                match_rates = _estimate_match_rates(
                    broadcast_masks.value, fp_rates, lengths, chunk["text"]
                )
                row_indices = chunk["place"]
                label_indices[row_indices], scores[row_indices] = match_rates.argmax(
                    axis=1
                ), match_rates.max(axis=1).clip(0, 1)
            predicted_labels = pa.array(labels).take(
                np.where(has_letter, label_indices, len(fp_rates))
            )
            fields = {
                "lang_pred": predicted_labels,
                "score": scores * has_letter,
                "has_letter": has_letter,
            }
            return pa.record_batch(fields).to_struct_array()

        return identify_language(text_or_empty())

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

        The score, from 0 to 1, is the fraction of the text's n-grams in the predicted language's
        profile. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        the model has no languages. Ids may be null or duplicated. Empty input gives empty output.
        """
        predictions_df = docs.select(doc_id(), self._verdict(docs).alias("verdict"))
        return predictions_df.select("doc_id", "verdict.lang_pred", "verdict.score")

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.2) -> DataFrame:
        """Keep documents scoring at least ``min_score`` in a trained language, with all columns.

        If the model has no languages, scores are uninformative, so all texts with a letter are kept.
        """
        prediction = self._verdict(docs)
        threshold = min_score if self.languages else 0.0
        return docs.where(prediction["has_letter"] & (prediction["score"] >= threshold))
