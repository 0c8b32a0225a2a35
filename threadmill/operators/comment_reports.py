"""Reports on comment text, authors and metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.json_values import is_json, json_type
from threadmill.functions.text import has_text, language_code
from threadmill.functions.times import utc_date
from threadmill.functions.word_lists import is_toxic
from threadmill.operators.decoding import with_json_string
from threadmill.operators.quantiles import approx_quantiles
from threadmill.operators.scoring import with_word_scores
from threadmill.sources.scratch import materialize

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def mean_scores() -> list[Column]:
    """Return the aggregate expressions for `mean_sentiment` and `mean_toxicity`."""
    return [F.avg(name).alias(f"mean_{name}") for name in ("sentiment", "toxicity")]


def language_task_scores(tasks: DataFrame) -> DataFrame:
    """Compute the count and mean scores of routed comments by language and task type."""
    grouped = with_word_scores(tasks).groupBy("language", "task_type")
    return grouped.agg(F.count("*").alias("comment_count"), *mean_scores())


def aggregate_scores_by_source(comments: DataFrame) -> DataFrame:
    """Compute counts and mean scores by metadata `source`. Blank comments are counted but excluded from the means."""
    source = F.col("source")
    is_blank = ~F.coalesce(has_text("text"), F.lit(False))
    scored = with_word_scores(with_json_string(comments, "metadata", "source")).select(
        F.when(source != "", source).otherwise("unknown").alias("source"),
        is_blank.alias("blank"),
        *(
            F.when(~is_blank, F.col(name)).alias(name)
            for name in ("sentiment", "toxicity")
        ),
    )
    return scored.groupBy("source").agg(
        F.count("*").alias("comment_count"),
        F.count_if("blank").alias("blank_count"),
        *mean_scores(),
    )


def profile_metadata(comments: DataFrame) -> DataFrame:
    """Compute the comment count and first and last seen times for each top-level metadata field and JSON type."""
    metadata = F.col("metadata")
    json_objects = comments.filter(metadata.rlike(r"\A\s*\{") & is_json(metadata))
    fields = F.transform(
        F.map_entries(F.from_json(metadata, "map<string, variant>")),
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return (
        json_objects.select("created_at", F.inline(F.array_distinct(fields)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("comment_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def build_user_profiles(comments: DataFrame) -> DataFrame:
    """Summarize each user's activity, scores and latest toxic comment.

    Pre-aggregating by user and day gives the active day count and reduces skew from shared accounts.
    """
    daily_totals = (
        with_word_scores(comments)
        .groupBy("user_id", utc_date("created_at"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_toxic()).alias("toxic"),
            F.sum("sentiment").alias("sentiment"),
            F.sum("toxicity").alias("toxicity"),
            F.max(F.when(is_toxic(), F.struct("created_at", "id"))).alias("last_toxic"),
        )
    )
    return daily_totals.groupBy("user_id").agg(
        F.sum("comments").alias("comment_count"),
        F.sum("toxic").alias("toxic_count"),
        F.count("*").alias("active_days"),
        (F.sum("sentiment") / F.sum("comments")).alias("mean_sentiment"),
        (F.sum("toxicity") / F.sum("comments")).alias("mean_toxicity"),
        F.max("last_toxic")["id"].alias("last_toxic_id"),
    )


def estimate_distinct_commenters(comments: DataFrame) -> DataFrame:
    """Estimate distinct users per language for each day and its trailing seven-day window.

    The comments are scanned once to build daily HyperLogLog sketches, which are merged for the weekly estimate.
    """
    language = language_code(F.col("language")).alias("language")
    daily_sketches = comments.groupBy(
        language, utc_date("created_at").alias("day")
    ).agg(
        F.count("*").alias("comments"),
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("language", F.date_add("day", "age").alias("created_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("comments"))).alias("comment_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.col("comment_count").isNotNull())
    )


def find_frequent_texts(cleaned: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the texts that make up at least `1 / one_in_n` of all comments, with their exact `text_count`.

    Grouping by text directly would shuffle every text, so the first pass counts rows per hash bucket.
    At most `one_in_n` buckets can contain a frequent text, and the second pass groups only the texts
    in those buckets: the frequent ones and at most about 1% of the rest.
    """
    bucket = F.shiftrightunsigned(
        F.xxhash64("text"), 64 - (100 * one_in_n).bit_length()
    )
    bucketed = cleaned.select("text", bucket.alias("bucket"))
    bucket_sizes = materialize(
        bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    )
    bucket_sizes = bucket_sizes.withColumn(
        "total", bucket_sizes.select(F.sum("size")).scalar()
    )
    candidate_buckets = bucket_sizes.filter(
        F.col("size") * one_in_n >= F.col("total")
    ).select("bucket", "total")
    text_counts = (
        bucketed.join(F.broadcast(candidate_buckets), "bucket")
        .groupBy("text", "total")
        .agg(F.count("*").alias("text_count"))
    )
    return text_counts.filter(F.col("text_count") * one_in_n >= F.col("total")).drop(
        "total"
    )


def estimate_text_length_quantiles(cleaned: DataFrame) -> DataFrame:
    """Compute approximate text length quantiles per language, in code points."""
    return (
        cleaned.select("language", F.length("text").alias("length"))
        .groupBy("language")
        .agg(
            F.count("*").alias("comment_count"),
            F.max("length").alias("max_length"),
            *approx_quantiles(
                "length", p50_length=0.5, p90_length=0.9, p99_length=0.99
            ),
        )
    )
