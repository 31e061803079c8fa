"""Cluster market areas into tiers by price level and days on market using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import alias_columns
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.summaries import median
from homefeed.schema import AREA, COUNTY
from homefeed.storage.outputs import write_outputs
from homefeed.storage.scratch import stage_with_metrics

AREA_PROFILE = SegmentSpec(
    [COUNTY, AREA],
    {
        "median_close_price": median("close_price"),
        "median_price_per_sq_ft": median("price_per_sq_ft"),
        "median_days_on_market": median("days_on_market"),
    },
)

_MAX_FIT_ATTEMPTS = 20


def _standardise_areas(areas_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the areas with their standardised log medians as ``point``, and the area count."""
    log_cols = {
        name: F.log1p(F.least(name, F.lit(1e300))) for name in AREA_PROFILE.measures
    }
    moments = {
        name: F.array(F.avg(col), F.stddev_pop(col)) for name, col in log_cols.items()
    }
    areas_df, metrics = stage_with_metrics(areas_df, area_count=F.count("*"), **moments)
    z_scores = []
    for name, col in log_cols.items():
        mean, stddev = metrics[name]
        z_scores.append((col - mean) / stddev if stddev else F.lit(0.0))
    point = F.array(*z_scores)
    features_df = areas_df.withColumns(
        {"point": point, "features": array_to_vector(point)}
    )
    return features_df, metrics["area_count"]


def _fit_kmeans(features_df: DataFrame, num_tiers: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=num_tiers, tol=1e-9, maxIter=500, seed=seed).fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_non_empty == num_tiers
            or num_non_empty == features_df.select("point").distinct().count()
        ):
            return model
    raise RuntimeError(
        f"k-means found no {num_tiers} tiers in {_MAX_FIT_ATTEMPTS} starts"
    )


def run_area_tiers(
    sales_df: DataFrame, output_path: str, num_tiers: int = 5
) -> DataFrame:
    """Write the ``areas`` and ``clusters`` tables, where ``cluster_id`` 0 is the cheapest tier."""
    features_df, area_count = _standardise_areas(AREA_PROFILE.summary(sales_df))
    if area_count:
        model = _fit_kmeans(features_df, num_tiers)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
        price_ranks = F.lit(
            [sorted(centroids).index(centroid) for centroid in centroids]
        )
        tiered_df = model.transform(features_df).withColumn(
            "cluster_id", F.get(price_ranks, "prediction")
        )
    else:
        tiered_df = features_df.withColumn("cluster_id", F.lit(0))
    tables = {
        "areas": tiered_df.drop("point", "features", "prediction"),
        "clusters": _describe_tiers(tiered_df),
    }
    return write_outputs(sales_df.sparkSession, output_path, tables)["areas"]


def _describe_tiers(tiered_df: DataFrame) -> DataFrame:
    """Return each tier's area count and centroid, in both standardised and original units."""
    aggregations = {"area_count": F.count("*")}
    for axis, name in enumerate(AREA_PROFILE.measures):
        aggregations[f"centre_{name}"] = F.avg(F.get("point", axis))
        aggregations[f"typical_{name}"] = F.expm1(F.avg(F.log1p(name)))
    return tiered_df.groupBy("cluster_id").agg(*alias_columns(aggregations))
