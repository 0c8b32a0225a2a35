"""Alert rules over service logs and scraped metrics. Each rule returns the alerts that fire."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadmill.functions.times import (
    DASHBOARD_WINDOW,
    floor_time,
    to_micros,
    micros_between,
)
from threadmill.operators.dashboards import get_deduplicated_logs, get_metric_samples
from threadmill.operators.sequences import (
    Ordering,
    with_row_index,
    with_runs,
    with_trailing_window,
)

ERROR_THRESHOLD_PERCENT = 1.0
WINDOW_STEP = timedelta(minutes=1)
LAG_THRESHOLD = 10_000
LAG_MIN_DURATION = timedelta(minutes=10)
BASELINE_BATCHES = 10
DELAY_FACTOR = 2.0
SILENCE_THRESHOLD = timedelta(minutes=2)


def lag_alerts(
    samples: DataFrame,
    threshold: int = LAG_THRESHOLD,
    hold: timedelta = LAG_MIN_DURATION,
) -> DataFrame:
    """Return periods when a consumer's lag exceeded `threshold` for at least `hold`. Missed scrapes don't end one."""
    lag_samples = (
        get_metric_samples(samples, "consumer_lag")
        .select("instance_name", "sampled_at", "reading")
        .distinct()
    )
    runs = with_runs(
        lag_samples,
        Ordering.by_time(["instance_name"], "sampled_at"),
        "reading",
        breaks=lambda previous, current: (previous > threshold)
        != (current > threshold),
    )
    is_sustained = micros_between("started_at", "sampled_at") >= to_micros(hold)
    return (
        runs.filter(F.col("reading") > threshold)
        .withColumnRenamed("run_start", "started_at")
        .groupBy("instance_name", "started_at")
        .agg(
            F.min(F.when(is_sustained, F.col("sampled_at"))).alias("fired_at"),
            F.max("sampled_at").alias("last_seen_at"),
            F.max("reading").alias("peak_lag"),
        )
        .filter(F.col("fired_at").isNotNull())
    )


def batch_delay_alerts(
    logs: DataFrame, history: int = BASELINE_BATCHES, factor: float = DELAY_FACTOR
) -> DataFrame:
    """Return batches whose latency exceeds `factor` times the mean of their query's previous `history` batches."""

    def compute_baseline(window_spec: WindowSpec) -> dict[str, Column]:
        preceding = window_spec.rowsBetween(-history, -1)
        return {
            "baseline_ms": F.when(
                F.count("*").over(preceding) == history,
                F.avg("latency_ms").over(preceding),
            )
        }

    batch_logs = get_deduplicated_logs(
        logs.filter(F.col("latency_ms").isNotNull()),
        "processor",
        "instance_name",
        "latency_ms",
    )
    # Any number of log lines may share a timestamp, so partition them into blocks by row index rather than time.
    indexed = with_row_index(
        batch_logs, ["instance_name"], ["logged_at", "log_id"], "line_no"
    )
    with_baseline = with_trailing_window(
        indexed,
        Ordering.by_number(["instance_name"], "line_no"),
        history,
        compute_baseline,
    )
    slow_batches = with_baseline.filter(
        F.col("latency_ms") > factor * F.col("baseline_ms")
    )
    return slow_batches.select(
        "log_id", "instance_name", "logged_at", "latency_ms", "baseline_ms"
    )


def error_rate_alerts(
    logs: DataFrame,
    percent: float = ERROR_THRESHOLD_PERCENT,
    window: timedelta = DASHBOARD_WINDOW,
    step: timedelta = WINDOW_STEP,
) -> DataFrame:
    """Return sliding windows in which more than `percent` of a model version's requests failed.

    Log lines are pre-aggregated per `step`, so only the counts are replicated across the
    overlapping windows.
    """
    if window % step:
        raise ValueError("the window must be a whole number of steps")
    step_counts = (
        get_deduplicated_logs(logs, "inference", "model_version", "failed")
        .groupBy(
            "model_version", F.unix_micros(floor_time("logged_at", step)).alias("step")
        )
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("errors"))
    )
    window_starts = F.sequence(
        F.col("step") - to_micros(window - step), "step", F.lit(to_micros(step))
    )
    window_counts = (
        step_counts.withColumn("start", F.explode(window_starts))
        .groupBy("model_version", F.timestamp_micros("start").alias("window_start"))
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    )
    alerts = window_counts.filter(100 * F.col("errors") > percent * F.col("requests"))
    return alerts.withColumn("error_rate", F.col("errors") / F.col("requests"))


def silence_alerts(
    logs: DataFrame, patience: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return periods of at least `patience` in which an extractor published nothing, from its first log line on.

    A period that is still open at the end of the log has a null `resumed_at`.
    """
    periods = with_silent_seconds(
        find_silent_periods(logs, patience), logs.select(F.max("logged_at")).scalar()
    )
    return periods.filter(F.col("silent_seconds") >= patience.total_seconds())


def with_silent_seconds(spells: DataFrame, log_end: Column) -> DataFrame:
    """Add each silent period's duration as `silent_seconds`, measured up to `log_end` if it is still open."""
    return spells.withColumn(
        "silent_seconds",
        micros_between("silent_from", F.coalesce("resumed_at", log_end)) / 1e6,
    )


def find_silent_periods(logs: DataFrame, patience: timedelta) -> DataFrame:
    """Return each extractor's closed output gaps of at least `patience`, plus its open gap of any duration.

    No such closed gap fits inside a time bucket of that length, so only each bucket's first and last output are sorted.
    """
    output_at = F.when(F.col("records") > 0, F.col("logged_at"))
    buckets = (
        logs.filter(F.col("stage") == "extractor")
        .groupBy("instance_name", floor_time("logged_at", patience).alias("slot"))
        .agg(
            F.min("logged_at").alias("first_line"),
            F.min(output_at).alias("first"),
            F.max(output_at).alias("last"),
        )
    )
    window_spec = Window.partitionBy("instance_name").orderBy("slot")
    started_at = F.when(F.row_number().over(window_spec) == 1, F.col("first_line"))
    gap_starts = buckets.withColumn(
        "silent_from", F.coalesce("last", started_at)
    ).filter(F.col("silent_from").isNotNull())
    gaps = gap_starts.select(
        "instance_name",
        "silent_from",
        F.lead("first").over(window_spec).alias("resumed_at"),
    )
    duration_micros = micros_between("silent_from", "resumed_at")
    return gaps.filter(
        duration_micros.isNull() | (duration_micros >= to_micros(patience))
    )
