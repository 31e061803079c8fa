"""Column expressions for arrays of half-open ``[start, end)`` spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def make_span(start: Column, end: Column) -> Column:
    """Build a span struct with both bounds cast to long."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the sorted gaps in ``[0, length)`` that no span covers. Input spans may overlap.

    With starts and ends sorted separately, there is a gap wherever the n-th end comes before the
    next start.
    """
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    return F.filter(
        F.zip_with(gap_starts, gap_ends, make_span),
        lambda gap: gap["start"] < gap["end"],
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    max_end = F.array_max(spans["end"])
    return bind_once(
        complement_spans(spans, max_end), lambda gaps: complement_spans(gaps, max_end)
    )


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def spans_or_empty(name: str) -> Column:
    """Return the named spans column with nulls replaced by an empty array."""
    return F.coalesce(name, F.array().cast(SPANS_TYPE))
