"""Feature engineering for the home models, producing inputs that are always non-null and finite."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import null_as_false
from homefeed.schema import AREA, COUNTY, RATE, SUBTYPE

# Default train/test cutoff: models train on data before this date and are evaluated on the rest.
TRAIN_BEFORE = date(2025, 1, 1)

_TYPICAL_LIVING_AREA = 1_700


def clamp(value: Column | str, low: float, high: float, typical: float) -> Column:
    """Clamp the value to ``[low, high]``, imputing nulls with ``typical``."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(typical)), F.lit(low)), F.lit(high)
    )


def clamp_and_centre(
    value: Column | str, low: float, high: float, typical: float
) -> Column:
    """Apply :func:`clamp` and centre the result by subtracting ``typical``."""
    return clamp(value, low, high, typical) - typical


def clamped_log_ratio(
    value: Column | str, low: float, high: float, typical: float
) -> Column:
    """Apply :func:`clamp` and return the natural log of the result's ratio to ``typical``."""
    return F.ln(clamp(value, low, high, typical) / typical)


def clamped_living_area() -> Column:
    """Clamp the living area so that placeholder values and data entry errors do not skew models."""
    return clamp("living_area", 200, 15_000, typical=_TYPICAL_LIVING_AREA)


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical features, each given as ``name: expression``.

    Categorical features are hashed into a fixed number of buckets. This avoids fitting a vocabulary
    that grows with the data, and values unseen in training contribute nothing.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]
    slots: int = 2**13

    def __add__(self, other: "Features") -> "Features":
        return Features(
            {**self.numbers, **other.numbers}, {**self.categories, **other.categories}
        )

    def select(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select ``passthrough_cols`` and the features expected by :meth:`fit` and its models."""
        numeric_cols = [
            col.cast("double").alias(name) for name, col in self.numbers.items()
        ]
        categorical_cols = [
            col.cast("string").alias(name) for name, col in self.categories.items()
        ]
        return df.select(*passthrough_cols, *numeric_cols, *categorical_cols)

    def fit(self, estimator: Estimator, train_df: DataFrame) -> PipelineModel:
        """Fit a pipeline of feature hashing, vector assembly and the given estimator."""
        hasher = FeatureHasher(
            numFeatures=self.slots, inputCols=list(self.categories), outputCol="hashed"
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "hashed"], outputCol="features"
        )
        return Pipeline(stages=[hasher, assembler, estimator]).fit(train_df)


def build_home_features() -> Features:
    """Build features from a home's attributes, its location and the mortgage rate.

    Numeric features are centred on a typical home and scaled so that a single regularisation
    penalty suits them all.
    """
    numeric_features = {
        "size": F.ln(clamped_living_area() / _TYPICAL_LIVING_AREA),
        "lot": clamped_log_ratio("lot_size_area", 500, 500_000, typical=7_000),
        "bedrooms": clamp_and_centre("bedrooms_total", 0, 8, typical=3) / 2,
        "bathrooms": clamp_and_centre("bathrooms_total_integer", 0, 8, typical=2) / 2,
        "garages": (clamp("garage_spaces", 0, 6, typical=0) - 1) / 2,
        "vintage": clamp_and_centre("year_built", 1880, 2100, typical=1985) / 50,
        "pool": null_as_false(F.col("pool_private_yn")),
        "view": null_as_false(F.col("view_yn")),
        "rate": clamp_and_centre(RATE, 0, 20, typical=6.5),
    }
    return Features(
        numeric_features,
        {name: F.col(name) for name in (SUBTYPE, COUNTY, "city", AREA)},
    )
