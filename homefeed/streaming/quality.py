"""Track running counts of data quality errors per export month and quarantine invalid listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.dates import parse_timestamp, is_unparseable_date
from homefeed.functions.expressions import any_of
from homefeed.operators.filters import is_residential, no_flags_set
from homefeed.operators.flags import add_flags, coordinate_flags
from homefeed.plans.cleaning import LISTINGS
from homefeed.schema import CONTRACT_DATE, DATE_COLUMNS, LISTING_DATE
from homefeed.session import temporary_setting
from homefeed.storage.store import TableStore
from homefeed.streaming.runner import create_checkpointed_writer

ERROR_COUNTS_TABLE = "error_counts"
QUARANTINE_DIR = "quarantine"

# The state holds one row per month and each task shuffles one per month, so few partitions suffice.
_STATE_PARTITIONS = 4


def _build_error_conditions() -> dict[str, Column]:
    """Return the error conditions checked on raw residential records, keyed by flag name."""
    listed_after_contract = parse_timestamp(F.col(LISTING_DATE)) > parse_timestamp(
        F.col(CONTRACT_DATE)
    )
    conditions = {
        "missing_required": ~LISTINGS.stages["required"],
        "unreadable_date": any_of(
            is_unparseable_date(F.col(name)) for name in DATE_COLUMNS
        ),
        "bad_timeline": (F.col("days_on_market") < 0) | listed_after_contract,
        "bad_coords": any_of(coordinate_flags().values()),
    }
    return {
        name: is_residential() & condition for name, condition in conditions.items()
    }


def start_quality_monitor(
    listings_df: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the quarantine and error count queries.

    The first appends invalid rows and their error flags to the Parquet folder
    ``output/quarantine``. The second maintains the ``error_counts`` table in the store at
    ``output``.
    """
    error_conditions = _build_error_conditions()
    flagged_df = add_flags(listings_df, error_conditions)
    counts_df = flagged_df.groupBy("export_month").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_residential()).alias("residential_count"),
        *(F.count_if(name).alias(f"{name}_count") for name in error_conditions),
    )

    def write_counts(batch_df: DataFrame, _batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        store.replace(ERROR_COUNTS_TABLE, batch_df)
        store.commit()

    invalid_df = flagged_df.where(~no_flags_set(error_conditions))
    quarantine_writer = create_checkpointed_writer(
        invalid_df, f"{output}/_checkpoint_{QUARANTINE_DIR}", every
    )
    counts_writer = create_checkpointed_writer(
        counts_df, f"{output}/_checkpoint_{ERROR_COUNTS_TABLE}", every
    )
    with temporary_setting(
        counts_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return [
            quarantine_writer.format("parquet").start(f"{output}/{QUARANTINE_DIR}"),
            counts_writer.outputMode("complete").foreachBatch(write_counts).start(),
        ]
