"""Dashboards and alerts based on service logs and metrics."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import alerts, dashboards
from threadmill.sources.tables import read_table, read_tables


def ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extracted comment count, extraction rate and extractor lag per five-minute window."""
    return dashboards.compute_ingestion_metrics(
        read_table(spark, data_dir, "service_logs")
    )


def processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts, batch durations and failed batches per streaming query and five-minute window."""
    return dashboards.compute_processing_metrics(
        read_table(spark, data_dir, "service_logs")
    )


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests, batch size, throughput and exact p95 latency per model version and five-minute window."""
    return dashboards.compute_inference_metrics(
        read_table(spark, data_dir, "service_logs")
    )


def reliability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate, retries, dead letters and producer errors per stage and five-minute window."""
    return dashboards.compute_reliability_metrics(
        read_table(spark, data_dir, "service_logs")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median, p95 and p99 latency per stage and model version."""
    return dashboards.estimate_latency_percentiles(
        read_table(spark, data_dir, "service_logs")
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cumulative counter's increase and rate per five-minute window, handling counter resets."""
    return dashboards.compute_counter_rates(
        read_table(spark, data_dir, "metric_samples")
    )


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total consumer lag and the consumer with the highest lag per topic and five-minute window."""
    return dashboards.compute_topic_lag(read_table(spark, data_dir, "metric_samples"))


def gpu_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inference latency and batch size by the worker's GPU utilization at request time."""
    return dashboards.compute_gpu_load_profile(
        *read_tables(spark, data_dir, "service_logs", "metric_samples")
    )


def lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers whose lag stayed above 10,000 messages for ten minutes."""
    return alerts.lag_alerts(read_table(spark, data_dir, "metric_samples"))


def batch_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaming batches that took more than twice the average duration of their query's previous ten."""
    return alerts.batch_delay_alerts(read_table(spark, data_dir, "service_logs"))


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows in which a model version's request error rate exceeded 1%."""
    return alerts.error_rate_alerts(read_table(spark, data_dir, "service_logs"))


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extractors that published no records for two minutes, including those that have not resumed."""
    return alerts.silence_alerts(read_table(spark, data_dir, "service_logs"))
