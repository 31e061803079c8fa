"""Data skew detection and skew-safe joins.

One subtype covers most homes, one county covers a fifth of them, and a placeholder key, parcel or
coordinate can cover any share. Operators use this module to process such *hot* groups, which are
too large for one task, separately. Strategies are always chosen from actual row counts, never from
estimates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import all_of, quote_identifier
from homefeed.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from homefeed.storage.scratch import stage_with_count, stage_with_metrics

SALT_COLUMN = "_salt"

_BYTES_PER_FIELD = 8
_BYTES_PER_HOT_GROUP = 3 * _BYTES_PER_FIELD


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.xxhash64(*map(quote_identifier, columns))


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Hash each row. Unlike a random number, this gives a retried task the same salts."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(F.spark_partition_id(), _hash_columns(hashable_cols))


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table with more than ``spark.homefeed.maxGroupRows`` rows; false if none.

    A group is known by the hash of its keys. A collision only sends a small group along the route
    for large ones, which gives the same result.

    Attributes:
        keys: the grouping columns.
        share_count: how many task-sized shares the hot groups make up together.
        shares: the number of shares of each hot group.
        group_count: how many hot groups there are.
    """

    keys: Sequence[str]
    share_count: int = 0
    shares: DataFrame | None = None
    group_count: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotGroups":
        """Detect hot groups in one pass over the key columns of a materialized table.

        ``row_count`` is the table's row count, or any other upper bound on group size. If that
        many rows fit in one task, the pass is skipped.
        """
        max_group_rows = MAX_GROUP_ROWS.get(df.sparkSession)
        if row_count is not None and row_count <= max_group_rows:
            return cls(keys)
        hot_groups_df = (
            df.groupBy(_hash_columns(keys).alias("_group"))
            .agg(F.ceil(F.count("*") / max_group_rows).cast("int").alias("_shares"))
            .where("_shares > 1")
        )
        salt_counts_df, metrics = stage_with_metrics(
            hot_groups_df, total=F.sum("_shares"), groups=F.count("*")
        )
        return cls(keys, metrics["total"] or 0, salt_counts_df, metrics["groups"])

    def __bool__(self) -> bool:
        return self.share_count > 0

    def _join_shares(self, df: DataFrame, how: str) -> DataFrame:
        """Join to ``shares``, by broadcast if it is small or else by salted sort-merge join."""
        spark = df.sparkSession
        hashed_df = df.withColumn("_group", _hash_columns(self.keys))
        if self.group_count * _BYTES_PER_HOT_GROUP <= MAX_BROADCAST_BYTES.get(spark):
            return hashed_df.join(F.broadcast(self.shares), "_group", how).drop(
                "_group"
            )
        num_salts = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), self.share_count
        )
        salted_df = hashed_df.withColumn(
            "_lane", F.pmod(_deterministic_row_hash(df), num_salts)
        )
        replicated_df = self.shares.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        join_keys = ["_group", "_lane"]
        return salted_df.join(replicated_df.hint("merge"), join_keys, how).drop(
            *join_keys
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that fit in one task."""
        return self._join_shares(df, "left_anti") if self else df

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are too large for one task."""
        return self._join_shares(df, "left_semi") if self else df.where("false")

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the skewed side of a join, distributing each hot group across its salt buckets."""
        salt = F.pmod(_deterministic_row_hash(df), F.coalesce("_shares", F.lit(1)))
        return (
            self._join_shares(df, "left").withColumn(SALT_COLUMN, salt).drop("_shares")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Salt the non-skewed side of a join, replicating each hot-group row once per salt bucket."""
        salts = F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)
        return (
            self._join_shares(df, "left")
            .withColumn(SALT_COLUMN, F.explode(salts))
            .drop("_shares")
        )


def stage_with_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotGroups]:
    """Stage ``df`` for multiple passes and detect its hot groups. Select the needed columns first."""
    staged_df, row_count = stage_with_count(df)
    return staged_df, HotGroups.find(staged_df, keys, row_count)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{position}" for position, key in enumerate(keys)}
    join_condition = all_of(
        F.equal_null(quote_identifier(key), alias) for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Shuffle join a materialized ``left_df``, which may have hot keys, to a non-skewed ``right_df``.

    The join is null-safe. ``how`` must be an inner join or one of the left join types. See
    :meth:`HotGroups.find` for ``row_count``.
    """
    hot_groups = HotGroups.find(left_df, keys, row_count)
    if hot_groups:
        left_df = hot_groups.spread(left_df)
        right_df = hot_groups.replicate(right_df)
        keys = [*keys, SALT_COLUMN]
    return _null_safe_join(left_df, right_df.hint("merge"), keys, how).drop(SALT_COLUMN)


class LookupTable:
    """A table with few rows per key, staged and sized so that a safe join strategy can be chosen."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = keys
        string_cols = [
            quote_identifier(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        fixed_bytes = _BYTES_PER_FIELD * (1 + len(df.columns))
        row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + fixed_bytes
        self.table, metrics = stage_with_metrics(
            df, size=F.coalesce(F.sum(row_bytes), F.lit(0))
        )
        self.is_empty = metrics["size"] == 0
        self._can_broadcast = metrics["size"] <= MAX_BROADCAST_BYTES.get(
            df.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a materialized ``df`` to this table, by broadcast if it is small or else with salting."""
        if self._can_broadcast:
            return _null_safe_join(df, F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)
