"""Synthetic comments for seeding a new environment or load testing."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import to_micros


@dataclass(frozen=True)
class CommentTemplate:
    """Settings for generated comments: text prefix, user id range, lookback period and metadata source."""

    text_prefix: str
    users: range
    period: timedelta
    source: str


SEED_TEMPLATE = CommentTemplate(
    "Sample comment #", range(0, 100_001), timedelta(hours=1), "seed"
)
LOAD_TEST_TEMPLATE = CommentTemplate(
    "Synthetic comment number ", range(1, 1_000_001), timedelta(0), "load-test"
)


def generate_sample_comments(
    spark: SparkSession, count: int, template: CommentTemplate = SEED_TEMPLATE
) -> DataFrame:
    """Generate comments with ids 1 to `count`, matching the comments table schema.

    User ids and ages are derived from hashes of the id, so task retries produce the same rows.
    """

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(max(num_buckets, 1)))

    age_micros = hash_bucket("age", to_micros(template.period))
    return spark.range(1, count + 1).select(
        "id",
        (hash_bucket("user", len(template.users)) + template.users.start).alias(
            "user_id"
        ),
        F.concat(F.lit(template.text_prefix), F.col("id").cast("string")).alias("text"),
        F.timestamp_micros(F.unix_micros(F.current_timestamp()) - age_micros).alias(
            "created_at"
        ),
        F.lit("en").alias("language"),
        F.to_json(F.struct(F.lit(template.source).alias("source"))).alias("metadata"),
    )
