"""Jobs that rely on adaptive query execution (AQE) for hot keys need plans that let Spark split skewed partitions."""

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON
from tests.compare import executed_plan
from threadmill import layouts
from threadmill.jobs.scoring import get_or_compute_features
from threadmill.jobs.storage import copy_results
from threadmill.operators.delivery import find_unanswered_requests
from threadmill.operators.results import enrich


@pytest.fixture
def rows(spark, set_conf):
    """Return a skewed DataFrame where half the rows have `key` 0, and scale down the AQE thresholds to match."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.3")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return spark.range(0, 20_000, numPartitions=4).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


def is_skew_join(joined_df):
    joined_df.collect()
    return "skew=true" in executed_plan(joined_df)


def make_results_df(df):
    return df.select(
        F.col("key").alias("comment_id"),
        F.lit("v1").alias("model_version"),
        F.lit(0.0).alias("sentiment"),
        (F.col("id") / 20_000).alias("toxicity"),
        F.lit(None).cast("array<float>").alias("embedding"),
        F.lit(NOON).alias("processed_at"),
    )


def test_enrich_uses_skew_join_for_hot_comment_id(rows):
    assert is_skew_join(
        enrich(make_results_df(rows), rows.select("id", F.lit("en").alias("language")))
    )


def test_feature_lookup_uses_skew_join_for_repeated_text(rows, new_table):
    cleaned_df = rows.select(
        F.col("id").alias("comment_id"), F.col("key").cast("string").alias("text")
    )
    assert is_skew_join(
        get_or_compute_features(cleaned_df, new_table(layouts.FEATURE_CACHE))
    )


def test_request_matching_uses_skew_join_for_hot_trace_id_and_timestamp(rows):
    traced_df = rows.select(
        "id",
        F.col("key").cast("string").alias("trace_id"),
        F.timestamp_seconds("key").alias("msg_time"),
    )
    assert is_skew_join(
        find_unanswered_requests(traced_df, traced_df.filter("id < 100"))
    )


def test_large_partition_is_written_by_multiple_tasks(rows, new_table):
    store = new_table(layouts.RESULT_STORE)
    copy_results(make_results_df(rows.withColumn("key", F.col("id") * 0)), store)
    assert len(store.read().inputFiles()) == 4
