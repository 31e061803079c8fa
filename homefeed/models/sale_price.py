"""Home valuation using a hedonic regression on log sale price.

Features are the home's attributes, location, closing month and that month's mortgage rate.
List price is excluded, so the model can value homes that are not for sale.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import month_index
from homefeed.functions.expressions import double_lit
from homefeed.models.features import (
    TRAIN_BEFORE,
    Features,
    clamped_living_area,
    clamp,
    build_home_features,
)
from homefeed.operators.outliers import compute_approx_fences
from homefeed.operators.rates import with_monthly_rate
from homefeed.operators.summaries import count, median, summarize_table
from homefeed.schema import CLOSE_DATE, LISTING_KEY
from homefeed.storage.outputs import write_model, write_table
from homefeed.storage.scratch import stage_with_count

# A log price per square foot this many IQRs beyond the quartiles is treated as a data entry error.
# Such prices are winsorized to the outlier fence for training.
_OUTLIER_FACTOR = 2.0


def _build_features(train_before: date) -> Features:
    years_since_cutoff = (
        month_index(CLOSE_DATE) - month_index(F.lit(train_before))
    ) / 12
    trend = clamp(years_since_cutoff, -30, 5, typical=0)
    return build_home_features() + Features(
        {"trend": trend}, {"season": F.month(CLOSE_DATE)}
    )


def _fit_model(features: Features, examples: DataFrame) -> PipelineModel:
    (fences,) = compute_approx_fences(
        examples, ["log_unit_price"], _OUTLIER_FACTOR
    ).values()
    winsorized = F.least(F.greatest("log_unit_price", fences.lower), fences.upper)
    label = F.col("log_price") + (winsorized - F.col("log_unit_price"))
    regression = LinearRegression(
        solver="l-bfgs", regParam=5e-5, standardization=False, maxIter=25
    )
    return features.fit(regression, examples.withColumn("label", label))


def _evaluate_accuracy(
    predictions: DataFrame, baseline_price: float | None, row_count: int
) -> DataFrame:
    def relative_error(estimate: Column) -> Column:
        return F.abs(estimate / F.col("close_price") - 1)

    errors = {
        "model_error": relative_error(F.col("predicted_price")),
        "baseline_error": relative_error(double_lit(baseline_price)),
    }
    measures = {"sale_count": count(), **{name: median(name) for name in errors}}
    return summarize_table(predictions.withColumns(errors), measures, row_count)


def run_price_model(
    sales: DataFrame,
    monthly_rates: DataFrame,
    output_dir: str,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a ``model`` on clean sales before ``train_before``; write ``predictions`` for the rest.

    ``accuracy`` compares its median relative error with a baseline that always predicts the median
    training price. If the training set is empty, no model is saved and predictions are null.
    """
    log_price = F.ln(clamp("close_price", 1, 1e12, typical=1))
    features = _build_features(train_before)
    examples = features.select(
        with_monthly_rate(sales, monthly_rates, CLOSE_DATE),
        LISTING_KEY,
        "close_price",
        log_price.alias("log_price"),
        (log_price - F.ln(clamped_living_area())).alias("log_unit_price"),
        (F.to_date(CLOSE_DATE) < train_before).alias("is_earlier"),
    )
    examples, row_count = stage_with_count(examples)
    train_df = examples.where("is_earlier")
    test_df = examples.where("NOT is_earlier")
    baseline_price = (
        summarize_table(train_df, {"price": median("close_price")}, row_count)
        .first()
        .price
    )
    if baseline_price is None:
        scored = test_df.withColumn("prediction", double_lit(None))
    else:
        scored = write_model(
            _fit_model(features, train_df), f"{output_dir}/model"
        ).transform(test_df)
    prices = scored.select(
        LISTING_KEY, "close_price", F.exp("prediction").alias("predicted_price")
    )
    predictions = write_table(prices, f"{output_dir}/predictions")
    write_table(
        _evaluate_accuracy(predictions, baseline_price, row_count),
        f"{output_dir}/accuracy",
    )
    return predictions
