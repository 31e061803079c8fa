"""Tests for hot key detection and for window and join correctness on skewed data."""

import pytest
from pyspark.sql import functions as F

from homefeed.operators.skew import (
    SALT_COLUMN,
    HotGroups,
    LookupTable,
    salted_join,
    stage_with_hot_groups,
)
from homefeed.operators.windows import GroupWindow, top_n_per_group
from homefeed.storage.scratch import stage
from tests.support import get_query_plan, collect_sorted_rows, override_settings, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third with the key ``hot``, a sixth with a null key, the rest in groups of three."""
    return stage(
        spark.range(0, 240, numPartitions=4).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id div 6) END AS key",
            "id * 7 % 240 AS position",
            "if(id % 5 = 0, NULL, id % 11) AS amount",
        )
    )


def test_only_groups_over_row_limit_are_hot(skewed, hot_route):
    hot_groups = HotGroups.find(skewed, ["key"])
    assert values(hot_groups.hot_rows(skewed).select("key").distinct(), "key") == [
        None,
        "hot",
    ]
    assert hot_groups.ordinary_rows(skewed).count() == 120


def test_large_hot_group_list_is_complete_and_not_broadcast(spark, skewed):
    with override_settings(spark, maxGroupRows=2, maxBroadcastBytes=500):
        hot_groups = HotGroups.find(skewed, ["key"])
        hot_df = hot_groups.hot_rows(skewed)
    assert (hot_groups.group_count, hot_df.count()) == (42, 240)
    assert "Broadcast" not in get_query_plan(hot_df)


def test_salting_splits_a_hot_key(skewed, hot_route):
    salt_counts_df = (
        HotGroups.find(skewed, ["key"])
        .spread(skewed)
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert max(values(salt_counts_df, "count")) <= 3 * 7


def test_group_window_matches_native_window_functions(skewed, any_route):
    window = GroupWindow(
        ["key"],
        ["position"],
        running={"row_no": F.lit(1), "so_far": "amount"},
        previous={"before": "amount"},
        following={"after": "amount"},
        overall={"largest": F.max("amount")},
    )
    over_clause = "OVER (PARTITION BY key ORDER BY position)"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"sum(amount) {over_clause}",
        f"lag(amount) {over_clause}",
        f"lead(amount) {over_clause}",
        "max(amount) OVER (PARTITION BY key)",
    )
    assert collect_sorted_rows(window.apply(skewed)) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_and_salted_joins_match_null_safe_join(spark, skewed, any_route, how):
    labels_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('4', 4) AS t(key, label)"
    )
    expected_df = skewed.join(
        labels_df.toDF("twin", "label"), skewed.key.eqNullSafe(F.col("twin")), how
    )
    assert collect_sorted_rows(
        LookupTable(labels_df, ["key"]).join(skewed, how)
    ) == collect_sorted_rows(expected_df.drop("twin"))
    assert collect_sorted_rows(
        salted_join(skewed, labels_df, ["key"], how)
    ) == collect_sorted_rows(expected_df.drop("twin"))


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    labels_df = spark.sql("SELECT 'hot' AS key, repeat('x', 1000) AS label")
    with override_settings(spark, maxBroadcastBytes=2000):
        assert "BroadcastHashJoin" in get_query_plan(
            LookupTable(labels_df, ["key"]).join(skewed)
        )
    with override_settings(spark, maxBroadcastBytes=1000):
        assert "Broadcast" not in get_query_plan(
            LookupTable(labels_df, ["key"]).join(skewed)
        )


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], ["position"], 2, "rank")
    assert values(top_df.where("key = 'hot'"), "position") == [0, 3]
    assert "row_number(), 2, Partial" in get_query_plan(top_df)


def test_skew_detection_counts_rows_exploded_from_small_source(spark, hot_route):
    exploded_df = spark.range(1).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(70)))
    )
    _, hot_groups = stage_with_hot_groups(exploded_df, ["id"])
    assert hot_groups.share_count == 10


def test_skew_detection_is_skipped_when_table_fits_one_task(spark, hot_route):
    failing_df = spark.range(7).select(
        F.raise_error("made up for the test").alias("key")
    )
    assert not HotGroups.find(failing_df, ["key"], row_count=7)


def test_staged_rows_are_stable_across_reads(spark):
    staged_df, _ = stage_with_hot_groups(
        spark.range(9).select(F.now().alias("key")), ["key"]
    )
    assert collect_sorted_rows(staged_df.select("*")) == collect_sorted_rows(
        staged_df.select("*")
    )
