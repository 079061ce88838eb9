"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from hangarworks.model.evaluation import estimate_average_precision
from hangarworks.plans import audits
from hangarworks.reports.extracts import estimate_frequent_components
from tests.support import get_expected_result


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def months(events):
    return events.opened_at.dt.date.map(lambda day: day.replace(day=1))


def test_frequent_component_estimates_are_within_error_bounds(spark, data):
    events = get_expected_result(data, "event_rows").to_pandas().query("not is_update")
    exact_counts = events.component_id.value_counts()
    estimates = (
        audits.approx_frequent_components(spark, data)
        .toPandas()
        .set_index("component_id")
    )
    total = exact_counts.sum()
    assert set(exact_counts[exact_counts >= 0.002 * total].index) <= set(
        estimates.index
    )
    assert set(estimates.index) <= set(
        exact_counts[exact_counts >= 0.001 * total].index
    )
    assert (
        estimates.n_rows - exact_counts[estimates.index]
    ).abs().max() <= 0.001 * total
    assert set(estimates.n_total) == {total}


def test_finds_frequent_components_when_cardinality_exceeds_sketch_capacity(spark):
    component_id_expr = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1002 = 1 THEN 'rare' ELSE string(id) END"
    events = spark.range(300_000).selectExpr(f"{component_id_expr} AS component_id")
    ((component_id, n_rows, n_total),) = estimate_frequent_components(events).collect()
    assert (component_id, n_total) == ("often", 300_000) and n_rows == pytest.approx(
        600, abs=150
    )


def test_average_precision_handles_scores_in_single_bin(spark):
    scored_df = spark.range(400).selectExpr(
        "id < 200 AS crowded",
        "0.5 + id * IF(id < 200, 1e-12, 1e-3) AS risk_score",
        "int(id % 200 >= 190) AS exceeds_48h",
    )
    estimates = estimate_average_precision(scored_df, ["crowded"]).collect()
    assert [row.pr_auc for row in estimates] == [1, 1]
