"""Row-count funnels: the rows remaining after each job stage, and rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import (
    explode_rows,
    first_matching_name,
    null_as_false,
)
from homefeed.operators.columns import union_by_name
from homefeed.operators.filters import is_residential

# A DataFrame and its named filters, each applied to the output of the previous one.
FunnelRun = tuple[DataFrame, Mapping[str, Column]]

# Optional weight column: the number of records that a pre-aggregated row represents.
ROW_WEIGHT = "_stands_for"


def initial_stages(df: DataFrame) -> FunnelRun:
    """Return the ``input`` and ``residential`` stages that every job starts with."""
    return df, {"input": F.lit(True), "residential": is_residential()}


def _count_passing_rows(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return one row with a column per stage, counting rows that pass it and all prior stages."""
    pass_flags = F.array(*map(null_as_false, stages.values()), F.lit(False))
    weight = F.col(ROW_WEIGHT) if ROW_WEIGHT in df.columns else F.lit(1)
    evaluated = df.select(
        F.array_position(pass_flags, False).alias("first_failed"), weight.alias("rows")
    )
    pass_counts = (
        F.expr(f"sum(if(first_failed > {i + 1}, rows, 0))") for i in range(len(stages))
    )
    return evaluated.agg(
        *(F.zeroifnull(count).alias(name) for name, count in zip(stages, pass_counts))
    )


def build_stage_funnel(*runs: FunnelRun) -> DataFrame:
    """Report the remaining and removed row counts per stage. Each run requires one scan."""
    names = [name for _, stages in runs for name in stages]
    run_counts = union_by_name(_count_passing_rows(*run) for run in runs)
    rows = [
        {
            "stage_no": F.lit(stage_no),
            "stage": F.lit(name),
            "rows_left": name,
            "rows_removed": F.col(previous) - F.col(name),
        }
        for stage_no, (previous, name) in enumerate(
            zip([names[0], *names], names), start=1
        )
    ]
    return run_counts.agg(*(F.max(name).alias(name) for name in names)).select(
        explode_rows(rows)
    )


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all of them."""
    return first_matching_name(
        {name: ~null_as_false(rule) for name, rule in rules.items()}
    )
