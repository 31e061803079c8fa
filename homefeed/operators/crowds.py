"""Nearest-neighbour search in grid cells too dense to join every query point to every site.

A high-rise or a jittered geocode can put thousands of sites within a metre. Their rounded distances
tie, so IDs break the tie. Each cell therefore returns only its recent sites with the lowest IDs.
Any other site is at least as far away as the cell's bounding box and has at least the next ID. If
that lower bound could beat the query's k-th neighbour, the search recurses into the cell's quadrants.

Both inputs use the grid index built by :mod:`homefeed.operators.neighbours`. Each query reads a
fixed number of rows per cell, so the cost is linear in the number of points regardless of density.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.geo import AXES, EARTH_RADIUS_M, haversine_m
from homefeed.operators.columns import union_by_name
from homefeed.operators.skew import LookupTable, salted_join
from homefeed.operators.windows import top_n_per_group
from homefeed.storage.scratch import iteration_scratch_scope, stage, stage_with_count

_COORDINATE_COLUMNS = ("latitude", "longitude")
# Well above any floating-point rounding error in a position.
_ROUNDING_TOLERANCE_M = 1e-6


@cache
def _rounded_distance_m() -> Column:
    """Return the great-circle distance to the neighbour, rounded to whole metres."""
    coordinates = (*_COORDINATE_COLUMNS, "neighbour_latitude", "neighbour_longitude")
    return F.floor(haversine_m(*map(F.col, coordinates)) + 0.5)


@cache
def _distance_lower_bound_m() -> Column:
    """Return a lower bound on the rounded distance to any site in the cell's bounding box."""
    gaps = (F.expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0D)") for a in AXES)
    chord = F.greatest(
        F.sqrt(sum(gap * gap for gap in gaps)) - _ROUNDING_TOLERANCE_M, F.lit(0.0)
    )
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(diameter * F.asin(F.least(chord / diameter, F.lit(1.0))) + 0.5)


def as_candidates(pairs: DataFrame) -> DataFrame:
    """Project query-site pairs to the candidate schema, adding their distance."""
    distance = _rounded_distance_m().alias("distance_m")
    return pairs.select(
        "id", "radius", "wanted", "neighbour_id", "neighbour_payload", distance
    )


@dataclass(frozen=True)
class DenseCellSearch:
    """Search for ``count`` neighbours from 1 to ``days`` days earlier, in cells keyed by ``keys``."""

    keys: Sequence[str]
    count: int
    days: int

    def is_recent(self) -> Column:
        """Return whether the site's day falls within the query's lookback window."""
        return F.expr("day - neighbour_day").between(1, self.days)

    def improve(
        self, candidates: DataFrame, probes: DataFrame, sites: DataFrame
    ) -> DataFrame:
        """Return each query's nearest neighbours among ``candidates`` and the sites in its probed cells.

        Queries with no cells left to probe are staged separately, so later iterations skip them.
        """
        join_keys, results = [*self.keys, "day"], []
        with iteration_scratch_scope(probes.sparkSession) as scratch:
            (probes, probe_count), sites = stage_with_count(probes), stage(sites)
            while probe_count:
                scratch.begin()
                top_sites = stage(self._least_ids(probes, sites))
                pairs = salted_join(probes, top_sites, join_keys, row_count=probe_count)
                nearest = stage(
                    self._nearest(candidates.unionByName(as_candidates(pairs)))
                )

                boxes = LookupTable(self._boxes(sites), self.keys)
                truncated_cells = boxes.join(
                    top_sites.where(F.col("place") > self.count)
                )
                unresolved = salted_join(
                    probes, truncated_cells, join_keys, row_count=probe_count
                )
                probes, probe_count = stage_with_count(
                    self._deeper(unresolved, nearest, probes.columns)
                )
                candidates = nearest.drop("rank")
                if probe_count:
                    active_ids = LookupTable(probes.select("id").distinct(), ["id"])
                    finished = active_ids.join(candidates, "left_anti")
                    with scratch.lasting():
                        results.append(stage(finished))
                    candidates = active_ids.join(candidates, "left_semi")
                    probed_cells = LookupTable(
                        probes.select(*self.keys).distinct(), self.keys
                    )
                    sites = stage(
                        probed_cells.join(self._quartered(boxes, sites), "left_semi")
                    )
            with scratch.lasting():
                return union_by_name([*results, stage(candidates)])

    def _least_ids(self, probes: DataFrame, sites: DataFrame) -> DataFrame:
        """Return the ``count + 1`` recent sites with the lowest IDs for each probed cell and day.

        A cell spans at most ``days`` days, so both sides of the join are bounded per cell.
        """
        limit = self.count + 1
        daily_sites = top_n_per_group(
            sites, [*self.keys, "neighbour_day"], ["neighbour_id"], limit, "place"
        )
        probe_keys = probes.select(*self.keys, "day").distinct()
        recent_sites = probe_keys.join(
            daily_sites.hint("merge"), list(self.keys)
        ).where(self.is_recent())
        return top_n_per_group(
            recent_sites, [*self.keys, "day"], ["neighbour_id"], limit, "place"
        )

    def _nearest(self, candidates: DataFrame) -> DataFrame:
        """Keep each query's ``count`` nearest sites, deduplicating any found in both a cell and its quadrant."""
        rank = F.dense_rank().over(
            Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
        )
        ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= self.count)
        return ranked.distinct()

    def _boxes(self, sites: DataFrame) -> DataFrame:
        """Compute each cell's bounding box, skipping cells whose sites all share one location."""
        bounds = [
            agg_func(f"neighbour_{name}").alias(f"{side}_{name}")
            for name in (*_COORDINATE_COLUMNS, *AXES)
            for side, agg_func in (("low", F.min), ("high", F.max))
        ]
        boxes = sites.groupBy(*self.keys).agg(*bounds)
        return boxes.where(
            "low_latitude < high_latitude OR low_longitude < high_longitude"
        )

    def _deeper(
        self, unresolved: DataFrame, nearest: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Generate probes for the quadrants of cells whose remaining sites could still be neighbours."""
        sort_key = F.struct("distance_m", "neighbour_id").alias("last")
        kth_neighbours = nearest.where(F.col("rank") == self.count).select(
            "id", sort_key
        )
        lower_bound = F.struct(
            _distance_lower_bound_m().alias("distance_m"), "neighbour_id"
        )
        quadrant_probes = (
            unresolved.where(_distance_lower_bound_m() <= F.col("radius"))
            .join(kth_neighbours, "id")
            .where(lower_bound < F.col("last"))
            .withColumn("quarter", F.explode(F.lit([0, 1, 2, 3])))
        )
        return quadrant_probes.withColumn("cell", F.xxhash64("cell", "quarter")).select(
            *columns
        )

    def _quartered(self, boxes: LookupTable, sites: DataFrame) -> DataFrame:
        """Assign each site to a quadrant of its cell's bounding box. Opposite extremes always separate."""
        is_north, is_east = (
            F.expr(
                f"int(neighbour_{name} - low_{name} > high_{name} - neighbour_{name})"
            )
            for name in _COORDINATE_COLUMNS
        )
        quadrant_cell = F.xxhash64("cell", 2 * is_north + is_east)
        return (
            boxes.join(sites).withColumn("cell", quadrant_cell).select(*sites.columns)
        )
