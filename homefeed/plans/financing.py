"""Monthly mortgage payments, computed from point-in-time mortgage rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.operators.rates import with_rates_as_of
from homefeed.schema import CLOSE_DATE, CONTRACT_DATE, LISTING_KEY
from homefeed.storage.scratch import stage


def compute_mortgage_payments(
    sales: DataFrame,
    weekly_rates: DataFrame,
    loan_to_value: float = 0.8,
    term_months: int = 360,
) -> DataFrame:
    """Compute each sale's fixed monthly payment at the rates as of its contract and close dates."""

    def compute_payment(rate_col: str) -> Column:
        monthly_rate = F.col(rate_col) / 1200
        denominator = -F.expm1(-term_months * F.log1p(monthly_rate))
        return (
            loan_to_value
            * F.col("close_price")
            * F.try_divide(monthly_rate, denominator)
        )

    staged_df = stage(
        sales.select(LISTING_KEY, "close_price", CONTRACT_DATE, CLOSE_DATE)
    )
    rate_to_date_col = {"offer_rate": CONTRACT_DATE, "close_rate": CLOSE_DATE}
    return with_rates_as_of(staged_df, weekly_rates, rate_to_date_col).select(
        LISTING_KEY,
        "close_price",
        *rate_to_date_col,
        compute_payment("offer_rate").alias("offer_payment"),
        compute_payment("close_rate").alias("close_payment"),
    )
