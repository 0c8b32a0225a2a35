"""Operational dashboards over service logs and scraped metrics.

Both inputs contain duplicate rows. Each report selects only the columns it needs before
deduplicating, and pre-aggregates before shuffling.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.times import (
    DASHBOARD_WINDOW,
    HOUR,
    floor_div,
    floor_time,
    floor_to,
    to_micros,
)
from threadmill.operators.quantiles import (
    exact_quantile,
    build_ranked_histogram,
    approx_quantiles,
)
from threadmill.operators.sequences import Ordering, with_trailing_window

UNKNOWN = "unknown"


def get_deduplicated_logs(
    logs: DataFrame, stage: str | None, *columns: str
) -> DataFrame:
    """Return distinct log lines for `stage` (all stages if None), with `log_id`, `logged_at` and `columns`.

    `columns` may include the derived `failed` flag. A null `model_version` is replaced with `unknown`.
    """
    if stage is not None:
        logs = logs.filter(F.col("stage") == stage)
    derived_columns = {
        "failed": F.col("status") == "error",
        "model_version": F.coalesce("model_version", F.lit(UNKNOWN)),
    }
    return (
        logs.withColumns(derived_columns)
        .select("log_id", "logged_at", *columns)
        .distinct()
    )


def get_metric_samples(samples: DataFrame, metric: str) -> DataFrame:
    """Return the successful scrapes of one metric, including duplicates."""
    return samples.filter((F.col("metric") == metric) & F.col("reading").isNotNull())


def _window_start(time_column: str, window: timedelta) -> Column:
    return floor_time(time_column, window).alias("window_start")


def _total(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _sum_successful_records() -> Column:
    return _total(F.when(~F.col("failed"), F.col("records")))


def compute_ingestion_metrics(
    logs: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Aggregate polls, extracted comments and lag across all extractors, per window."""
    extractor_logs = get_deduplicated_logs(
        logs, "extractor", "instance_name", "records", "lag_seconds"
    )
    return extractor_logs.groupBy(_window_start("logged_at", window)).agg(
        F.count("*").alias("polls"),
        _total("records").alias("extracted"),
        (_total("records") / window.total_seconds()).alias("per_second"),
        F.count_distinct("instance_name").alias("instances"),
        F.avg("lag_seconds").alias("mean_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def compute_processing_metrics(
    logs: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Aggregate batches, failures, records and batch latency per streaming query and window."""
    processor_logs = get_deduplicated_logs(
        logs, "processor", "instance_name", "failed", "records", "latency_ms"
    )
    return processor_logs.groupBy(
        "instance_name", _window_start("logged_at", window)
    ).agg(
        F.count("*").alias("batches"),
        F.count_if("failed").alias("failed_batches"),
        _sum_successful_records().alias("processed"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def compute_inference_metrics(
    logs: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Compute request count, batch size, throughput and exact p95 latency per model version and window."""
    keys = ["model_version", "window_start"]
    inference_logs = get_deduplicated_logs(
        logs, "inference", "model_version", "failed", "records", "latency_ms"
    )
    latency_histogram = build_ranked_histogram(
        inference_logs.select("*", _window_start("logged_at", window)),
        keys,
        "latency_ms",
        F.count("*").alias("requests"),
        F.count("records").alias("batches"),
        F.sum("records").alias("sent"),
        _sum_successful_records().alias("handled"),
        few_values=True,
    )
    return latency_histogram.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.try_divide(F.sum("sent"), F.sum("batches")).alias("mean_batch_size"),
        (F.sum("handled") / window.total_seconds()).alias("per_second"),
        exact_quantile("latency_ms", 0.95).alias("p95_latency_ms"),
    )


def compute_reliability_metrics(
    logs: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Aggregate errors, retries, dead letters and producer errors per stage and window."""
    counters = ("retries", "dead_letters", "producer_errors")
    deduplicated_logs = get_deduplicated_logs(logs, None, "stage", "failed", *counters)
    return deduplicated_logs.groupBy("stage", _window_start("logged_at", window)).agg(
        F.count("*").alias("operations"),
        F.count_if("failed").alias("errors"),
        (F.count_if("failed") / F.count("*")).alias("error_rate"),
        *(_total(name).alias(name) for name in counters),
    )


def estimate_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per stage, model version and hour."""
    latency_logs = get_deduplicated_logs(
        logs.filter(F.col("latency_ms").isNotNull()),
        None,
        "stage",
        "model_version",
        "latency_ms",
    )
    return latency_logs.groupBy(
        "stage", "model_version", floor_time("logged_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("line_count"),
        *approx_quantiles("latency_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
    )


def compute_counter_rates(
    samples: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Compute each cumulative counter's increase and rate per window. A decrease is treated as a reset to zero."""
    series_keys = ["metric", "instance_name"]
    counter_samples = samples.filter(
        F.col("metric").endswith("_total") & F.col("reading").isNotNull()
    )
    with_previous = with_trailing_window(
        counter_samples.select(*series_keys, "sampled_at", "reading").distinct(),
        Ordering.by_time(series_keys, "sampled_at"),
        reach=1,
        columns=lambda window_spec: {"previous": F.lag("reading").over(window_spec)},
    ).filter(F.col("previous").isNotNull())
    is_reset = F.col("reading") < F.col("previous")
    increase = F.sum(
        F.when(is_reset, F.col("reading")).otherwise(
            F.col("reading") - F.col("previous")
        )
    )
    return with_previous.groupBy("metric", _window_start("sampled_at", window)).agg(
        increase.alias("increase"),
        (increase / window.total_seconds()).alias("per_second"),
        F.count_if(is_reset).alias("resets"),
    )


def compute_topic_lag(
    samples: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Compute each topic's total lag and highest-lag consumer from every consumer's latest sample in the window."""
    topic = F.coalesce("topic", F.lit(UNKNOWN)).alias("topic")
    consumer_lags = (
        get_metric_samples(samples, "consumer_lag")
        .groupBy(topic, _window_start("sampled_at", window), "instance_name")
        .agg(F.max_by("reading", "sampled_at").alias("lag"))
    )
    return consumer_lags.groupBy("topic", "window_start").agg(
        F.count("*").alias("consumers"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        F.min_by("instance_name", F.struct(-F.col("lag"), "instance_name")).alias(
            "worst_consumer"
        ),
    )


def compute_gpu_load_profile(
    logs: DataFrame,
    samples: DataFrame,
    max_age: timedelta = timedelta(seconds=60),
    band_width: int = 10,
) -> DataFrame:
    """Aggregate inference batch size and latency by the worker's last reported GPU utilization.

    `gpu_band` is -1 when no sample is recent enough. The as-of join unions requests and samples and
    sorts them in time buckets of `max_age`, replicating each sample into the next bucket. This avoids
    a pairwise join and spreads a busy worker's rows across partitions.
    """
    measures = ("records", "latency_ms")
    requests = (
        get_deduplicated_logs(
            logs, "inference", "instance_name", "model_version", *measures
        )
        .groupBy(
            "instance_name", "model_version", F.unix_micros("logged_at").alias("at")
        )
        .agg(
            F.count("*").alias("requests"),
            *(F.sum(name).alias(f"{name}_sum") for name in measures),
            *(F.count(name).alias(f"{name}_count") for name in measures),
        )
    )
    time_bucket = floor_div(F.col("at"), to_micros(max_age))
    gpu_samples = (
        get_metric_samples(samples, "gpu_utilization")
        .select("instance_name", F.unix_micros("sampled_at").alias("at"), "reading")
        .distinct()
        .withColumn("slot", F.explode(F.array(time_bucket, time_bucket + 1)))
    )
    timeline = requests.withColumn("slot", time_bucket).unionByName(
        gpu_samples, allowMissingColumns=True
    )

    is_request = F.col("reading").isNull()
    window_spec = Window.partitionBy("instance_name", "slot").orderBy("at", is_request)
    latest_sample = F.last(
        F.when(~is_request, F.struct("at", "reading")), ignorenulls=True
    )
    matched = timeline.withColumn(
        "load",
        latest_sample.over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    is_fresh = F.col("at") - F.col("load.at") <= to_micros(max_age)
    band = F.when(is_fresh, floor_to(F.col("load.reading"), band_width)).otherwise(-1)

    def compute_mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

    return (
        matched.filter(is_request)
        .groupBy("model_version", band.alias("gpu_band"))
        .agg(
            F.sum("requests").alias("requests"),
            compute_mean("records").alias("mean_batch_size"),
            compute_mean("latency_ms").alias("mean_latency_ms"),
        )
    )
