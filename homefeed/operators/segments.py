"""Market segment summaries by subtype, location or office, and table previews."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.operators.columns import select_existing
from homefeed.operators.filters import all_not_null
from homefeed.operators.skew import HotGroups
from homefeed.operators.summaries import Measure, get_input_columns, summarize
from homefeed.schema import record_order
from homefeed.storage.scratch import stage_with_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SegmentSpec:
    """The grouping keys that define market segments, and the measures to compute for each.

    If the input is already materialized, pass its ``row_count`` to avoid staging it again.
    """

    keys: Sequence[str]
    measures: Mapping[str, Measure]

    def summary(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Return one row per segment, excluding records with a null key."""
        keyed_df = df.where(all_not_null(*self.keys))
        hot_groups = (
            None
            if row_count is None
            else HotGroups.find(keyed_df, self.keys, row_count)
        )
        return summarize(keyed_df, self.keys, self.measures, hot_groups)

    def report(self, df: DataFrame, row_count: int | None = None) -> DataFrame | None:
        """Return the summary sorted by key, or warn and return ``None`` if a key column is missing."""
        if missing_keys := [key for key in self.keys if key not in df.columns]:
            log.warning(
                "skipping a summary, because the data lacks %s", ", ".join(missing_keys)
            )
            return None
        return self.summary(df, row_count).orderBy(*self.keys)

    def first(self, summary_df: DataFrame, count: int = 5) -> DataFrame:
        """Return the first ``count`` segments of a summary, ordered by key rather than by size."""
        return summary_df.orderBy(*self.keys).limit(count)

    def drilldown(self, df: DataFrame) -> DataFrame:
        """Return a rollup at every ``depth``, from the whole market (0) down to all the keys.

        A record with a null key is excluded only at the depths that group by that key.
        """
        staged_df, row_count = stage_with_count(
            df.select(get_input_columns(self.keys, self.measures))
        )
        has_key = F.array(*(all_not_null(key) for key in self.keys), F.lit(False))
        depths = F.sequence(
            F.lit(0), (F.array_position(has_key, False) - 1).cast("int")
        )
        masked_keys = {
            key: F.when(F.col("depth") >= depth, F.col(key))
            for depth, key in enumerate(self.keys, start=1)
        }
        exploded_df = staged_df.withColumn("depth", F.explode(depths)).withColumns(
            masked_keys
        )
        keys = ["depth", *self.keys]
        return summarize(
            exploded_df,
            keys,
            self.measures,
            HotGroups.find(exploded_df, keys, row_count),
        )


def preview_records(
    df: DataFrame, columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the first records in feed order, with ``row_no`` and whichever ``columns`` exist."""
    order = record_order(df)
    head_df = df.orderBy(*order).limit(count)
    numbered_df = head_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order))
    )
    return select_existing(numbered_df, ["row_no", *columns])
