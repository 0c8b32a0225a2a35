"""Tests that block-partitioned operators match standard window functions regardless of block boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import table
from tests.compare import assert_same_rows, sorted_rows
from threadmill.operators import sequences
from threadmill.operators.evaluation import compute_auc_and_brier
from threadmill.operators.quantiles import exact_quantile, build_ranked_histogram
from threadmill.operators.sequences import Ordering


def reference_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with non-contiguous steps: a hot key, a small key and a single-row key."""
    rng = random.Random(1)
    rows_per_key = {"hot": 400, "small": 12, "single": 1}
    records = [
        (key, step, rng.randrange(-5, 20))
        for key, num_rows in rows_per_key.items()
        for step in rng.sample(range(-300, 300), num_rows)
    ]
    return table(spark, "key string, step bigint, value bigint", records)


@pytest.fixture(params=[0, 3, 5, 20], ids=lambda bits: f"blocks of {2**bits}")
def ordering(request, spark):
    return Ordering.by_number(["key"], "step", block_bits=request.param)


def test_running_aggregates_match_window_functions(rows, ordering):
    value = F.col("value")
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    actual_df = sequences.with_running_aggregates(
        rows,
        ordering,
        total=sequences.sum_before(value),
        overall=sequences.sum_overall(value),
        peak=sequences.max_before(value),
        following=sequences.next_value(value, "step"),
    )
    expected_columns = {
        "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "overall": F.sum(value).over(Window.partitionBy("key")),
        "peak": F.max(value).over(preceding_window),
        "following": F.lead(value).over(reference_window()),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


def test_trailing_frames_match_window_functions(rows, ordering):
    def build_columns(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-4, -1)),
            "previous": F.lag("value").over(window),
        }

    assert_same_rows(
        sequences.with_trailing_window(rows, ordering, 4, build_columns),
        rows.withColumns(build_columns(reference_window())),
    )


@pytest.mark.parametrize("jump", [5, 21])
def test_runs_match_sequential_reference(rows, ordering, jump):
    expected, previous = [], None
    for key, step, value in sorted_rows(rows):
        is_same_run = (
            previous is not None and previous[0] == key and value - previous[2] <= jump
        )
        previous = (
            (key, step, value, previous[3], previous[4] + 1)
            if is_same_run
            else (key, step, value, step, 0)
        )
        expected.append(previous)
    assert (
        sorted_rows(
            sequences.with_runs(
                rows, ordering, "value", lambda prev, curr: curr - prev > jump
            )
        )
        == expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_index_is_contiguous_across_range_partitions(rows, keys, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("value", "step", "key")
    )
    actual_df = sequences.with_row_index(rows, keys, ["value", "step", "key"], "index")
    assert_same_rows(actual_df, rows.withColumn("index", row_number - 1))


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(300)],
        "ties": [rng.randrange(4) for _ in range(101)],
        "pair": [10, 20],
        "single": [7],
    }
    records = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("nulls", None)]
    histogram_df = build_ranked_histogram(
        table(spark, "key string, value bigint", records), ["key"], "value"
    )
    quantiles = [0, 0.5, 0.95, 1]
    actual_df = histogram_df.groupBy("key").agg(
        F.array(*(exact_quantile("value", quantile) for quantile in quantiles))
    )
    expected = {
        key: pytest.approx(np.quantile(group, quantiles).tolist())
        for key, group in groups.items()
    }
    assert dict(sorted_rows(actual_df)) == expected | {"nulls": [None] * 4}


def test_auc_matches_pairwise_brute_force(spark):
    rng = random.Random(3)
    scores = [
        rng.choice([0.0, 0.5, 1.0, rng.random(), rng.random() / 1e6])
        for _ in range(400)
    ]
    labels = [rng.random() < 0.2 + score / 2 for score in scores]
    records = [("mixed", *pair) for pair in zip(scores, labels)] + [
        ("one-sided", 0.25, True),
        ("one-sided", 0.5, None),
    ]
    metrics_df = compute_auc_and_brier(
        table(spark, "key string, score double, truth boolean", records),
        ["key"],
        "score",
        "truth",
    )
    brier = np.mean((np.array(scores) - labels) ** 2)
    assert sorted_rows(metrics_df) == [
        (
            "mixed",
            400,
            sum(labels),
            pytest.approx(brute_force.auc(scores, labels)),
            pytest.approx(brier),
        ),
        ("one-sided", 1, 1, None, 0.5625),
    ]
