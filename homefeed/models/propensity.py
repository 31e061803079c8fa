"""Logistic regression model for the probability that a new listing sells.

To avoid target leakage, features come from a listing's first record and exclude anything only
known later: status, days on market, buyer and closing details.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import double_lit
from homefeed.models.features import (
    TRAIN_BEFORE,
    Features,
    clamped_living_area,
    build_home_features,
    clamped_log_ratio,
)
from homefeed.operators.dedup import keep_first
from homefeed.operators.filters import all_not_null
from homefeed.operators.parsing import parse_dates
from homefeed.operators.rates import with_monthly_rate
from homefeed.operators.windows import GroupWindow
from homefeed.plans.cleaning import filter_residential_with_key
from homefeed.schema import LISTING_KEY, LISTING_DATE
from homefeed.storage.outputs import write_model, write_table
from homefeed.storage.scratch import stage_with_metrics

# The L2 penalty acts as a prior that a location or office shifts the log odds by about this much.
# It prevents overfitting to offices with few listings, and weakens as the training set grows.
_COEFFICIENT_PRIOR_SCALE = 0.15


def _build_features() -> Features:
    list_price_per_sq_ft = F.nullifzero("original_list_price") / clamped_living_area()
    return build_home_features() + Features(
        numbers={
            "asking": clamped_log_ratio(list_price_per_sq_ft, 50, 4_000, typical=450)
        },
        categories={
            "office": F.col("list_office_name"),
            "season": F.month(LISTING_DATE),
        },
    )


def label_listings(listing_feed: DataFrame, sold_feed: DataFrame) -> DataFrame:
    """Label each residential listing's first record with ``was_sold``, dropping undated ones."""
    first_records = parse_dates(
        keep_first(filter_residential_with_key(listing_feed)), [LISTING_DATE]
    )
    sold_keys = sold_feed.select(LISTING_KEY, F.lit(True).alias("was_sold")).distinct()
    return (
        first_records.where(all_not_null(LISTING_DATE))
        .join(sold_keys, LISTING_KEY, "left")
        .fillna(False, ["was_sold"])
    )


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC ``auc``: the probability that sold outscores unsold.

    Ties count as half. Uses cumulative counts over the sorted scores to avoid enumerating pairs.
    """
    score_counts = scores.groupBy("sale_probability").agg(
        all_not_null("sale_probability").alias("is_scored"),
        F.count_if("was_sold").alias("sold"),
        F.count_if(~F.col("was_sold")).alias("unsold"),
    )
    score_window = GroupWindow(
        ["is_scored"], ["sale_probability"], running={"not_above": "unsold"}
    )
    concordant_pairs = F.when(
        F.col("is_scored"), F.expr("sold * (not_above - unsold / 2)")
    )
    sold_count, unsold_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("sold", "unsold")
    )
    return score_window.apply(score_counts).agg(
        sold_count.alias("sold_count"),
        unsold_count.alias("unsold_count"),
        F.try_divide(
            F.sum(concordant_pairs), sold_count.cast("double") * unsold_count
        ).alias("auc"),
    )


def run_propensity_model(
    listings: DataFrame,
    monthly_rates: DataFrame,
    output_dir: str,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a ``model`` on listings before ``train_before``; write ``scores`` for the rest.

    Also writes the test set AUC to ``ranking_quality``. Scores are null if the training set is empty.
    """
    features = _build_features()
    examples = features.select(
        with_monthly_rate(listings, monthly_rates, LISTING_DATE),
        LISTING_KEY,
        "was_sold",
        F.col("was_sold").cast("double").alias("label"),
        (F.to_date(LISTING_DATE) < train_before).alias("is_earlier"),
    )
    examples, metrics = stage_with_metrics(examples, earlier=F.count_if("is_earlier"))
    train_df = examples.where("is_earlier")
    test_df = examples.where("NOT is_earlier")
    if metrics["earlier"]:
        regression = LogisticRegression(
            family="binomial",
            regParam=1 / (_COEFFICIENT_PRIOR_SCALE**2 * metrics["earlier"]),
            standardization=False,
            maxIter=25,
        )
        model = write_model(features.fit(regression, train_df), f"{output_dir}/model")
        sale_probability = vector_to_array("probability")[1].alias("sale_probability")
        scored = model.transform(test_df).select(
            LISTING_KEY, "was_sold", sale_probability
        )
    else:
        scored = test_df.select(
            LISTING_KEY, "was_sold", double_lit(None).alias("sale_probability")
        )
    scores = write_table(scored, f"{output_dir}/scores")
    write_table(ranking_quality(scores), f"{output_dir}/ranking_quality")
    return scores
