"""Tests that skewed groups are split across tasks, even when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.compare import executed_plan
from threadmill.llm.documents import join_totals
from threadmill.llm.mixing import plan_mix


@pytest.fixture(autouse=True)
def scaled_down(few_partitions, set_conf):
    set_conf("spark.sql.shuffle.partitions", "8")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.3")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def test_join_totals_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "bucket", F.col("id") * (F.col("id") % 2)
    )
    result_df = (
        join_totals(df, df.groupBy("bucket").count(), "bucket")
        .groupBy("bucket", F.col("id") % 8)
        .max("count")
    )
    assert max(row[2] for row in result_df.collect()) == 10_000
    assert "skew=true" in executed_plan(result_df)


def test_plan_mix_spreads_skewed_source_across_partitions(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('w ', 1000) AS text", "'hot' AS source"
    )
    mix_plan_df = plan_mix(
        docs, spark.createDataFrame([("hot", 1)], "source string, weight int")
    )
    assert (
        len(
            set(
                mix_plan_df.select(
                    F.spark_partition_id(), F.col("taken") >= 0
                ).collect()
            )
        )
        > 3
    )
