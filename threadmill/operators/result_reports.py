"""Reports on stored results, for dashboards, moderators and model rollouts."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import has_text
from threadmill.functions.times import HOUR, floor_time, utc_date
from threadmill.functions.word_lists import is_toxic
from threadmill.operators.comment_reports import mean_scores
from threadmill.operators.relational import broadcast_if_small
from threadmill.operators.results import (
    get_latest_results,
    enrich,
    with_processing_date,
)
from threadmill.schemas import RESULT_KEY
from threadmill.sources.scratch import materialize


def hourly_scores(results: DataFrame) -> DataFrame:
    """Compute the result count, toxic count and mean scores per model version and processing hour."""
    return results.groupBy(
        "model_version", floor_time("processed_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("result_count"),
        F.count_if(is_toxic()).alias("toxic_count"),
        *mean_scores(),
    )


def build_daily_rollup(results: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate each model version's latest scores at every `grain`: `day_language`, `day`, `language` and `total`."""
    by_day = F.grouping("dt") == 0
    by_language = F.grouping("language") == 0
    grain = (
        F.when(by_day & by_language, "day_language")
        .when(by_day, "day")
        .when(by_language, "language")
    )
    grouping_sets = [
        ["model_version", *columns]
        for columns in (["dt", "language"], ["dt"], ["language"], [])
    ]
    rollup = (
        enrich(get_latest_results(results), comments, "user_id")
        .groupingSets(grouping_sets, "model_version", "dt", "language")
        .agg(
            grain.otherwise("total").alias("grain"),
            F.count("*").alias("result_count"),
            F.count_if(is_toxic()).alias("toxic_count"),
            F.count_distinct("user_id").alias("user_count"),
            *mean_scores(),
        )
    )
    keys = ["model_version", "grain", "dt", "language"]
    return rollup.select(*keys, *(name for name in rollup.columns if name not in keys))


def get_top_toxic(
    results: DataFrame, comments: DataFrame, model_version: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most toxic comments per day and language, with author and text, for moderators.

    Each task keeps only its local top `top_n` rows per group before the shuffle, and text is joined
    only to the final top-ranked rows.
    """
    toxic_results = enrich(
        get_latest_results(results, model_version).filter(is_toxic()), comments
    ).filter("comment_found")
    rank_window = Window.partitionBy("dt", "language").orderBy(
        F.desc("toxicity"), "comment_id"
    )
    ranked = toxic_results.select(
        "dt",
        "language",
        F.row_number().over(rank_window).alias("place"),
        "comment_id",
        "toxicity",
    )
    top_ranked = broadcast_if_small(materialize(ranked.filter(F.col("place") <= top_n)))
    comment_details = comments.select(
        F.col("id").alias("comment_id"), "user_id", "text"
    )
    review_queue = comment_details.join(top_ranked, "comment_id")
    return review_queue.select(
        "dt", "language", "place", "comment_id", "user_id", "toxicity", "text"
    )


def coverage(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Report how many comments with text have a result, per creation date and model version."""
    scorable = comments.filter(has_text("text")).select(
        F.col("id").alias("comment_id"), utc_date("created_at").alias("created_date")
    )
    versions = results.select(F.collect_set("model_version")).scalar()
    expected = (
        scorable.groupBy("created_date")
        .agg(F.count("*").alias("scorable_count"))
        .withColumn("versions", versions)
        .select(
            "created_date",
            F.explode("versions").alias("model_version"),
            "scorable_count",
        )
    )
    keys = ["created_date", "model_version"]
    scored = (
        scorable.join(results.select(*RESULT_KEY).distinct(), "comment_id")
        .groupBy(*keys)
        .count()
    )
    scored_count = F.coalesce("count", F.lit(0))
    return expected.join(scored, keys, "left").select(
        *expected.columns,
        scored_count.alias("scored_count"),
        (scored_count / F.col("scorable_count")).alias("coverage"),
    )


def compare_versions(
    results: DataFrame, comments: DataFrame, main_version: str, canary_version: str
) -> DataFrame:
    """Compare the latest canary and main model scores by language, for comments scored by both.

    A single aggregation by comment selects each version's latest results and pairs them.
    """

    def latest_score(version: str, score_col: str) -> Column:
        return F.max_by(
            score_col, F.when(F.col("model_version") == version, F.col("processed_at"))
        )

    def mean_abs_diff(score_col: str) -> Column:
        return F.avg(
            F.abs(F.col(f"main_{score_col}") - F.col(f"canary_{score_col}"))
        ).alias(f"{score_col}_gap")

    versions = {"main": main_version, "canary": canary_version}
    scores = [
        latest_score(v, s).alias(f"{role}_{s}")
        for role, v in versions.items()
        for s in ("sentiment", "toxicity")
    ]
    paired_scores = (
        results.filter(F.col("model_version").isin(main_version, canary_version))
        .groupBy("comment_id")
        .agg(*scores, F.max("processed_at").alias("processed_at"))
        .dropna()
    )
    main_toxic = is_toxic("main_toxicity")
    canary_toxic = is_toxic("canary_toxicity")
    return (
        enrich(paired_scores, comments)
        .groupBy("language")
        .agg(
            F.count("*").alias("pair_count"),
            mean_abs_diff("sentiment"),
            mean_abs_diff("toxicity"),
            F.avg("main_toxicity").alias("main_toxicity"),
            F.avg("canary_toxicity").alias("canary_toxicity"),
            F.count_if(canary_toxic & ~main_toxic).alias("newly_toxic"),
            F.count_if(main_toxic & ~canary_toxic).alias("no_longer_toxic"),
        )
    )


def drift(results: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the total variation distance (0 to 1) between each model version's daily and overall toxicity histograms."""
    bin_index = F.greatest(
        F.least(F.floor(num_bins * F.col("toxicity")), F.lit(num_bins - 1)), F.lit(0)
    )
    daily_histograms = (
        with_processing_date(get_latest_results(results))
        .withColumn("bin", bin_index)
        .groupBy("model_version", "dt")
        .agg(
            F.count("*").alias("result_count"),
            F.avg("toxicity").alias("mean_toxicity"),
            *(
                F.count_if(F.col("bin") == index).alias(f"bin_{index}")
                for index in range(num_bins)
            ),
        )
    )
    version_window = Window.partitionBy("model_version")

    def abs_proportion_diff(count_col: str) -> Column:
        overall_proportion = F.sum(count_col).over(version_window) / F.sum(
            "result_count"
        ).over(version_window)
        return F.abs(F.col(count_col) / F.col("result_count") - overall_proportion)

    distance = (
        reduce(add, (abs_proportion_diff(f"bin_{index}") for index in range(num_bins)))
        / 2
    )
    return daily_histograms.select(
        "model_version", "dt", "result_count", "mean_toxicity", distance.alias("drift")
    )
