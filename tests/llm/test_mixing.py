"""Test balanced sampling against its constraints, and targets against hand-computed values."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homefeed.llm import cube
from homefeed.llm.mixing import Mixture
from homefeed.llm.queries import build_cyclic_weights, source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

UNITS_STRATEGY = st.tuples(
    st.integers(0, 100), st.sampled_from([0, 0, 1, 7, 7, 300, 100_000])
)


@settings(max_examples=300, deadline=None)
@given(st.lists(UNITS_STRATEGY, min_size=1, max_size=30), st.integers(0, 9))
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, seed
):
    percents, sizes = np.array(units).T
    probs = percents / 100
    rng = np.random.default_rng(seed)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert (
        np.count_nonzero(flight_probs % 1) <= 2
        and 0 <= flight_probs.min() <= flight_probs.max() <= 1
    )
    assert flight_probs.sum() == pytest.approx(probs.sum(), abs=1e-6)
    assert flight_probs @ sizes == pytest.approx(probs @ sizes, abs=1e-2)
    error = abs((cube.run_landing_phase(flight_probs, sizes) - probs) @ sizes)
    assert error <= sizes[flight_probs % 1 > 0].max(initial=0) / 2 + 1e-2


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = rng.uniform(0.1, 0.9, 12)
    sizes = rng.integers(1, 500, 12)
    mean_probs = np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(2_000)], axis=0
    )
    assert mean_probs == pytest.approx(probs, abs=0.04)


def weights(spark, *rows):
    return table(spark, "source string, weight double", rows)


def test_shortfall_of_small_sources_is_redistributed_iteratively(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 490,
        None: 300,
        "unweighted": 100,
        "mute": 0,
    }
    docs = documents(
        spark,
        [(1, generate_text(1, size), None, source) for source, size in sizes.items()],
    )
    weights_df = weights(
        spark, ("tiny", 3), ("small", 2), ("large", 3), (None, 1), ("mute", 9)
    )
    targets = dict(Mixture(weights_df).plan(docs).select("source", "target").collect())
    expected = {
        "tiny": 30,
        "small": 300,
        "large": 502.5,
        None: 167.5,
        "unweighted": 0,
        "mute": 0,
    }
    assert targets == pytest.approx(expected)


def test_multilevel_plan_balances_word_and_document_counts_deterministically(spark):
    rng = random.Random(8)
    rows = [
        (n, generate_text(n, rng.randrange(60)), None, rng.choice("aaab"))
        for n in range(3_000)
    ]
    docs = documents(spark, rows)
    mixture = Mixture(weights(spark, ("a", 1), ("b", 1.5)), block_size=24)
    plan = mixture.plan(docs).toPandas()
    for _, group in plan.groupby("source"):
        rate = group["target"].max() / group["size"].sum()
        assert abs(group["copies"] @ group["size"] - group["target"].max()) <= 30
        assert abs(group["copies"].sum() - rate * len(group)) <= 2
        assert set(group["copies"]) == {int(rate), int(rate) + 1}
    rerun_df = mixture.plan(docs.repartition(7, "source"))
    assert collect_sorted_rows(rerun_df, "doc_id", "copies") == sorted(
        zip(plan["doc_id"], plan["copies"])
    )


def test_apply_matches_plan_on_edge_cases(spark):
    rows = [(*row, None, "x" if row[0] == 7 else None) for row in EDGE_CASE_ROWS]
    rows += [(30, generate_text(30, 1_000), None, "y")] * 25
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture(build_cyclic_weights(docs))
    plan = mixture.plan(docs).collect()
    mixed_df = mixture.apply(docs)
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan], expected_sizes)
    assert {row.copies for row in plan if row.doc_id == 30} == {2, 3}
    assert mixed_df.dtypes == docs.dtypes
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == expected_counts
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark, any_route):
    sources = ["", "B", "a", "s10", "s2", "z", "é", "￿", "🙂", None]
    weights_df = build_cyclic_weights(
        documents(spark, [(1, "", None, source) for source in sources * 2])
    )
    assert_same_rows(weights_df.collect(), zip(sources, [1, 2, 3] * 4))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert Mixture(build_cyclic_weights(docs)).apply(docs).isEmpty()


def test_query_meets_every_target_within_tolerance(spark, data_dir):
    mix = source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "source_size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert sources["source_size"].equals(mix.groupby("source")["size"].sum())
    assert (sources["taken"] / sources["target"]).between(0.95, 1.05).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()
