"""FracMinHash document sketches, implemented with built-in column expressions only.

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Its size grows with the
text, and all texts are sampled at the same rate. Sketches can therefore be merged, and unlike with
fixed-size sketches, the containment of a paragraph in a book is estimated as accurately as that of
two texts of equal size.

A sketch is a struct of the sorted ``hashes`` and the overall minimum hash, ``least``. The minimum
is null for text with no words, and is only a fallback for texts too short to keep any hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm.spans import bind_once
from homefeed.llm.tables import doc_id

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds FracMinHash sketches. Only sketches built with the same settings are comparable.

    Attributes:
        shingle_words: number of words per shingle.
        scale: inverse sampling rate; on average, one in ``scale`` hashes is kept.
    """

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise ValueError("the shingle length and the scale must be 1 at least")

    def sketch(self, text: Column) -> Column:
        """Sketch the full text after lowercasing it and splitting on ASCII whitespace.

        Text shorter than a shingle is treated as one shingle. Null or blank text has no shingles.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(_: Column, index: Column) -> Column:
                shingle = (
                    F.get(words, index + offset) for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            num_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            return F.transform(F.slice(words, 1, num_shingles), hash_shingle)

        def sketch_hashes(hashes: Column) -> Column:
            sampled_hashes = F.filter(
                hashes, lambda value: value <= _MAX_HASH // self.scale
            )
            return _make_sketch(F.array_distinct(sampled_hashes), F.array_min(hashes))

        lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
        return bind_once(
            bind_once(F.array_remove(F.split(lowercased, r"\s"), ""), hash_shingles),
            sketch_hashes,
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``sketch`` for every row, including null ids and duplicates."""
        return docs.select(doc_id(), self.sketch(F.col("text")).alias("sketch"))

    def shingle_count(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        return F.size(sketch["hashes"]).cast("long") * self.scale


def _make_sketch(hashes: Column, min_hash: Column) -> Column:
    return F.struct(F.sort_array(hashes).alias("hashes"), min_hash.alias("least"))


def merge(first: Column, second: Column) -> Column:
    """Merge two sketches into the exact sketch of the union of their texts' shingles."""
    hashes = F.array_union(first["hashes"], second["hashes"])
    return _make_sketch(hashes, F.least(first["least"], second["least"]))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``; null if ``part`` kept no hash."""
    intersection_size = F.size(F.array_intersect(part["hashes"], whole["hashes"]))
    return F.try_divide(intersection_size, F.size(part["hashes"]))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1.

    If neither sketch kept a hash, the result is 1 when their minimum hashes match and 0 otherwise.
    Two texts with no words therefore have similarity 1.
    """
    union_size = F.size(F.array_union(first["hashes"], second["hashes"]))
    intersection_size = F.size(first["hashes"]) + F.size(second["hashes"]) - union_size
    same_min_hash = F.equal_null(first["least"], second["least"]).cast("double")
    return F.coalesce(F.try_divide(intersection_size, union_size), same_min_hash)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as 16 hex digits per hash.

    Falls back to the minimum hash if none was kept. Text with no words yields an empty string.
    """
    hashes = F.array_compact(F.array_union(sketch["hashes"], F.array(sketch["least"])))
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))
