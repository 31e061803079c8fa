"""Exact k-nearest-neighbour search over the recent points in each group.

Each point probes only the grid cells and time slots that overlap its search radius. If there are
enough neighbours within the radius, they are the nearest. Otherwise the point is retried with a
larger radius. Four optimizations keep the cost of each iteration linear in the number of points:

* Points with the same location and day share one search, and only the first k can be neighbours.
* The radius is estimated per group and iteration to yield only a few candidate pairs per point.
* Points just before a spike in volume use daily time slots, to avoid scanning the spike needlessly.
* Pairs are counted per cell, and dense cells are searched without generating all their pairs;
  see :mod:`homefeed.operators.crowds`.

The same counts limit shuffle cost. The join's partition count scales with the number of pairs, so
they can be ranked in memory, and later iterations drop unprobed sites before the shuffle.

Below, a *site* is a point that can be a neighbour, a *query* (or *seeker*) is a point whose
neighbours are not yet resolved, and a *probe* is a query paired with one cell to search.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.geo import AXES, EARTH_RADIUS_M, to_cartesian_m
from homefeed.operators.columns import union_by_name
from homefeed.operators.crowds import DenseCellSearch, as_candidates
from homefeed.operators.skew import SALT_COLUMN, HotGroups, LookupTable, salted_join
from homefeed.operators.windows import GroupWindow, top_n_per_group
from homefeed.storage.scratch import (
    iteration_scratch_scope,
    stage,
    stage_with_count,
    stage_with_metrics,
)

_COORDINATE_COLUMNS = ("latitude", "longitude")
_MAX_SEARCH_RADIUS_M = 4.0 * EARTH_RADIUS_M
# Grid cell width as a multiple of the search radius, so most queries overlap only a few cells.
_CELL_SIZE_IN_RADII = 4
# Switch to daily slots when full-length slots would hold this many times a point's candidates.
_MAX_SLOT_SKEW = 16
# Maximum query count at which it is worth checking whether the probes can be broadcast.
_FEW_SEEKERS = 30_000
# Target pairs compared per task. Only those that are recent and within the radius get sorted.
_PAIRS_PER_TASK = 8_000_000


def _with_cartesian_coords(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add Cartesian coordinates. They compress poorly, so they are recomputed after each shuffle."""
    position = to_cartesian_m(*(prefix + name for name in _COORDINATE_COLUMNS))
    return df.withColumns({prefix + axis: value for axis, value in position.items()})


@cache
def _chord_distance_m() -> Column:
    """Return the chord distance to the neighbour, a cheap lower bound on great-circle distance."""
    x, y, z = (F.col(axis) - F.col(f"neighbour_{axis}") for axis in AXES)
    return F.sqrt(x * x + y * y + z * z)


@cache
def _grid_cell_index(axis: str, radii: int = 0) -> Column:
    """Return the grid cell index on ``axis`` at an offset of ``radii`` search radii from the point.

    The radius is padded by one metre because distances are rounded.
    """
    radius = F.col("radius") + 1
    return F.floor(
        F.greatest(F.col(axis) + radii * radius, F.lit(0.0))
        / (_CELL_SIZE_IN_RADII * radius)
    )


@dataclass(frozen=True)
class _GridCells:
    """Statistics for the grid cells that contain both probes and sites.

    Cells are keyed by hash only. A collision just merges two counts and does not affect results.

    Attributes:
        table: one row per ``cell``, with a ``crowded`` flag marking dense cells.
        crowded_count: number of dense cells.
        pair_count: number of probe-site pairs in sparse cells.
        site_count: number of sites in sparse cells.
    """

    table: DataFrame
    crowded_count: int
    pair_count: float
    site_count: int

    def where(self, condition: str) -> LookupTable:
        return LookupTable(self.table.where(condition).select("cell"), ["cell"])


@dataclass(frozen=True)
class RecentNeighbourSearch:
    """Search for the ``count`` nearest points in the same group from 1 to ``days`` days earlier.

    ``pairs_per_site`` trades the number of iterations against the cost of each, and cells with more
    than ``max_cell_pairs`` pairs are treated as dense. Neither setting affects the results.
    """

    groups: Sequence[str]
    count: int
    days: int
    pairs_per_site: float = 20
    max_cell_pairs: int = 1_000_000

    def find(self, points: DataFrame) -> DataFrame:
        """Return one row per (point, neighbour) pair.

        ``points`` must have the group columns, a unique ``id``, ``latitude``, ``longitude``, an
        integer ``day`` and a ``payload``. The result has ``id``, ``rank``, ``neighbour_id``,
        ``neighbour_payload`` and ``distance_m`` in whole metres. Ties are broken by lowest id.
        """
        valid_points = (
            _with_cartesian_coords(points).where("NOT isnan(x + y + z)").drop(*AXES)
        )
        dedup_window = GroupWindow(
            [*self.groups, "latitude", "longitude", "day"],
            ["id"],
            running={"copy_no": F.lit(1)},
            overall={"leader": F.min("id")},
        )
        points, point_count = stage_with_count(dedup_window.apply(valid_points))
        sites = points.where(F.col("copy_no") <= self.count).drop("leader")
        neighbours = self._search(sites, point_count)

        duplicates = points.where("copy_no > 1").select("id", "leader")
        leader_ids = LookupTable(
            points.where("copy_no = 2").select("leader"), ["leader"]
        )
        leader_neighbours = leader_ids.join(
            neighbours.withColumnRenamed("id", "leader"), "left_semi"
        )
        duplicate_neighbours = salted_join(
            duplicates, leader_neighbours, ["leader"], row_count=point_count
        )
        return neighbours.unionByName(duplicate_neighbours.drop("leader"))

    def _search(self, sites: DataFrame, point_count: int) -> DataFrame:
        results = []
        with iteration_scratch_scope(sites.sparkSession) as scratch:
            queries, query_count = stage_with_count(self._seekers(sites, point_count))
            while query_count or not results:
                scratch.begin()
                grids = LookupTable(self._next_grids(queries), self.groups)
                queries = grids.join(queries)
                probes, indexed_sites = self._probes(queries), self._filed(
                    grids.join(sites)
                )
                candidates = self._candidates(
                    probes, indexed_sites, query_count, point_count
                )
                with scratch.lasting():
                    results.append(stage(self._certain_neighbours(candidates)))

                unresolved_ids = queries.select("id").join(
                    results[-1].where("rank = 1"), "id", "left_anti"
                )
                unresolved = LookupTable(unresolved_ids, ["id"]).join(
                    queries, "left_semi"
                )
                next_queries = unresolved.withColumn("searched", F.col("radius"))
                queries, query_count = stage_with_count(
                    next_queries.drop("radius", "by_day_until")
                )
        return union_by_name(results)

    def _candidates(
        self,
        probes: DataFrame,
        indexed_sites: DataFrame,
        query_count: int,
        point_count: int,
    ) -> DataFrame:
        """Return candidate sites for each query, including the nearest ones within its radius."""
        cells = self._count_cells(probes, indexed_sites)
        if not cells.crowded_count:
            return self._within_radius(
                probes, indexed_sites, cells, query_count, point_count
            )

        dense_cells = cells.where("crowded")
        dense_probes, dense_sites = (
            dense_cells.join(side, "left_semi") for side in (probes, indexed_sites)
        )
        probes, indexed_sites = (
            dense_cells.join(side, "left_anti") for side in (probes, indexed_sites)
        )
        # Only queries that probe a dense cell send their candidates through the dense-cell search.
        dense_query_ids = LookupTable(dense_probes.select("id").distinct(), ["id"])
        sparse_only_probes, mixed_probes = (
            dense_query_ids.join(probes, how) for how in ("left_anti", "left_semi")
        )
        mixed_cells = self._count_cells(mixed_probes, indexed_sites)
        dense_candidates = self._crowds().improve(
            self._within_radius(
                mixed_probes, indexed_sites, mixed_cells, query_count, point_count
            ),
            _with_cartesian_coords(dense_probes),
            _with_cartesian_coords(dense_sites, "neighbour_"),
        )
        sparse_candidates = self._within_radius(
            sparse_only_probes, indexed_sites, cells, query_count, point_count
        )
        return sparse_candidates.unionByName(dense_candidates)

    def _crowds(self) -> DenseCellSearch:
        return DenseCellSearch(["cell", *self.groups], self.count, self.days)

    def _count_cells(self, probes: DataFrame, indexed_sites: DataFrame) -> _GridCells:
        combined = union_by_name(
            [
                probes.select("cell", "day"),
                indexed_sites.select("cell", "neighbour_day"),
            ]
        )
        site_count = F.count("neighbour_day")
        pair_count = F.count("day").cast("double") * site_count
        cells = combined.groupBy("cell").agg(
            site_count.alias("sites"), pair_count.alias("pairs")
        )
        table, metrics = stage_with_metrics(
            cells.where("pairs > 0").withColumn(
                "crowded", F.col("pairs") > self.max_cell_pairs
            ),
            crowded_count=F.count_if("crowded"),
            pair_count=F.expr("coalesce(sum(if(crowded, 0, pairs)), 0)"),
            site_count=F.expr("coalesce(sum(if(crowded, 0, sites)), 0)"),
        )
        return _GridCells(table, **metrics)

    def _within_radius(
        self,
        probes: DataFrame,
        indexed_sites: DataFrame,
        cells: _GridCells,
        query_count: int,
        point_count: int,
    ) -> DataFrame:
        """Return the recent sites within each query's radius, from sparse cells only."""
        dense_search = self._crowds()
        parallelism = probes.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(cells.pair_count / _PAIRS_PER_TASK))
        if query_count <= _FEW_SEEKERS and num_partitions == parallelism:
            pairs = LookupTable(_with_cartesian_coords(probes), dense_search.keys).join(
                _with_cartesian_coords(indexed_sites, "neighbour_")
            )
        else:
            if 2 * cells.site_count <= point_count:
                indexed_sites = cells.where("NOT crowded").join(
                    indexed_sites, "left_semi"
                )
            pairs = self._shuffled_pairs(
                probes, indexed_sites, num_partitions, point_count
            )
        return as_candidates(
            pairs.where(
                dense_search.is_recent() & (_chord_distance_m() <= pairs.radius + 1)
            )
        )

    def _shuffled_pairs(
        self,
        probes: DataFrame,
        indexed_sites: DataFrame,
        num_partitions: int,
        point_count: int,
    ) -> DataFrame:
        """Join on cell, repartitioning explicitly since Spark sizes tasks by input, not output."""
        hot_cells = HotGroups.find(indexed_sites, ["cell"], 2 * point_count)
        join_keys = ["cell", "_groups"]
        if hot_cells:
            indexed_sites, probes = hot_cells.spread(
                indexed_sites
            ), hot_cells.replicate(probes)
            join_keys.append(SALT_COLUMN)
        # Nulls inside a struct compare equal; a null-safe join would shuffle both sides again.
        probes, indexed_sites = (
            side.withColumn("_groups", F.struct(*self.groups))
            .drop(*self.groups)
            .repartition(num_partitions, *join_keys)
            for side in (probes, indexed_sites)
        )
        return _with_cartesian_coords(probes).join(
            _with_cartesian_coords(indexed_sites, "neighbour_").hint("merge"), join_keys
        )

    def _seekers(self, sites: DataFrame, point_count: int) -> DataFrame:
        """Build the initial queries from the sites that have candidates.

        ``reach`` is the distance to a random site in the group, rounded up to a power of sqrt(2).
        """
        pairing_window = GroupWindow(
            self.groups,
            [F.xxhash64("id"), "id"],
            previous={f"neighbour_{name}": name for name in _COORDINATE_COLUMNS},
            overall={"group_sites": F.count("*")},
        )
        hot_groups = HotGroups.find(sites, self.groups, point_count)
        paired = pairing_window.apply(sites.drop("payload"), hot_groups).where(
            "copy_no = 1"
        )
        distance = F.greatest(
            F.coalesce(_chord_distance_m(), F.lit(_MAX_SEARCH_RADIUS_M)), F.lit(1.0)
        )
        queries = _with_cartesian_coords(
            _with_cartesian_coords(paired), "neighbour_"
        ).select(
            *self.groups,
            "id",
            "day",
            *_COORDINATE_COLUMNS,
            "group_sites",
            F.pow(2.0, F.ceil(2 * F.log2(distance)) / 2).alias("reach"),
            F.lit(0.0).alias("searched"),
        )
        return LookupTable(self._calendar(sites), [*self.groups, "day"]).join(queries)

    def _calendar(self, sites: DataFrame) -> DataFrame:
        """Return the candidate count and time slot length for each group and day with candidates."""
        day_window = Window.partitionBy(*self.groups).orderBy("day")

        def cumulative_site_count(day_offset: int) -> Column:
            frame = day_window.rangeBetween(Window.unboundedPreceding, day_offset)
            return F.coalesce(F.sum("count").over(frame), F.lit(0))

        candidate_count = cumulative_site_count(-1) - cumulative_site_count(
            -self.days - 1
        )
        full_slot_site_count = cumulative_site_count(self.days) - cumulative_site_count(
            -2 * self.days
        )
        use_daily_slots = (
            full_slot_site_count > _MAX_SLOT_SKEW * candidate_count + self.days
        )
        daily_counts = sites.groupBy(*self.groups, "day").count()
        calendar = daily_counts.select(
            *self.groups,
            "day",
            F.greatest(F.col("day") - self.days, F.min("day").over(day_window)).alias(
                "first_day"
            ),
            candidate_count.alias("candidates"),
            F.when(use_daily_slots, 1).otherwise(self.days).alias("slot_days"),
        )
        return calendar.where("candidates > 0")

    def _next_grids(self, queries: DataFrame) -> DataFrame:
        """Return each unresolved group's next ``radius`` and the last day that uses daily slots.

        The ``reach`` values are a sample of query-to-candidate distances, so the cumulative
        candidate count up to a given reach estimates how many pairs that radius would produce.
        """
        reach_window = Window.partitionBy(*self.groups).orderBy("reach")
        pair_estimates = queries.groupBy(
            *self.groups, "group_sites", "searched", "reach"
        ).agg(
            F.sum(F.sum(F.col("candidates").cast("double")))
            .over(reach_window)
            .alias("pairs"),
            F.max(F.when(F.col("slot_days") == 1, F.col("day"))).alias("by_day_until"),
        )
        meets_pair_target = F.col("pairs") >= self.pairs_per_site * F.col("group_sites")
        target_radius = F.coalesce(
            F.min(F.when(meets_pair_target, F.col("reach"))),
            F.lit(_MAX_SEARCH_RADIUS_M),
        )
        return pair_estimates.groupBy(*self.groups).agg(
            F.greatest(target_radius, 2 * F.max("searched")).alias("radius"),
            F.max("by_day_until").alias("by_day_until"),
        )

    def _cell_key(self) -> Column:
        cell_cols = [f"cell_{axis}" for axis in AXES]
        return F.xxhash64(*self.groups, "slot_days", "slot", *cell_cols).alias("cell")

    def _filed(self, sites: DataFrame) -> DataFrame:
        """Index sites by grid cell, with one row per site and time slot length in use."""
        needs_daily_slot = F.col("day") <= F.col("by_day_until")
        all_slot_lengths = F.lit(sorted({1, self.days}))
        slot_lengths = F.when(needs_daily_slot, all_slot_lengths).otherwise(
            F.lit([self.days])
        )
        neighbour_aliases = {
            name: f"neighbour_{name}"
            for name in ("id", "payload", "day", *_COORDINATE_COLUMNS)
        }
        return (
            _with_cartesian_coords(sites)
            .withColumns({f"cell_{axis}": _grid_cell_index(axis) for axis in AXES})
            .withColumn("slot_days", F.explode(slot_lengths))
            .withColumn("slot", F.expr("floor(day / slot_days)"))
            .select(self._cell_key(), *self.groups, *neighbour_aliases)
            .withColumnsRenamed(neighbour_aliases)
        )

    def _probes(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per time slot and grid cell that it must search."""
        slots = F.expr(
            "sequence(floor(first_day / slot_days), floor((day - 1) / slot_days))"
        )
        probes = _with_cartesian_coords(queries).withColumn("slot", F.explode(slots))
        for axis in AXES:
            cells = F.sequence(_grid_cell_index(axis, -1), _grid_cell_index(axis, 1))
            probes = probes.withColumn(f"cell_{axis}", F.explode(cells))
        required_count = F.least("candidates", F.lit(self.count)).alias("wanted")
        return probes.select(
            self._cell_key(),
            *self.groups,
            "id",
            "day",
            *_COORDINATE_COLUMNS,
            "radius",
            required_count,
        )

    def _certain_neighbours(self, candidates: DataFrame) -> DataFrame:
        """Return the neighbours of queries whose required neighbours are all within ``radius``."""
        nearest = top_n_per_group(
            candidates, ["id"], ["distance_m", "neighbour_id"], self.count, "rank"
        )
        within_radius_count = F.count_if(F.expr("distance_m <= radius")).over(
            Window.partitionBy("id")
        )
        return (
            nearest.withColumn("within_radius", within_radius_count)
            .where("within_radius = wanted")
            .select("id", "rank", "neighbour_id", "neighbour_payload", "distance_m")
        )
