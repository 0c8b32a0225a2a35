"""Tests for dashboard metrics and for each alert just above and below its threshold."""

import itertools

import pytest

from tests.builders import NOON, at, table
from tests.compare import sorted_rows, sorted_values
from threadmill import schemas
from threadmill.operators import alerts, dashboards

_log_ids = itertools.count()


def make_log_record(stage, seconds, instance="a", status="ok", **extra_fields):
    fields = {
        "log_id": next(_log_ids),
        "logged_at": at(seconds),
        "stage": stage,
        "instance_name": instance,
    }
    return {**fields, "status": status, **extra_fields}


def make_metric_series(metric, instance, values_by_time):
    return [
        (metric, instance, at(seconds), None, value)
        for seconds, value in values_by_time.items()
    ]


@pytest.fixture
def logs(spark):
    """Return a factory that builds a service log DataFrame with every record duplicated."""
    return lambda *records: table(spark, schemas.SERVICE_LOG_SCHEMA, records * 2)


@pytest.fixture
def samples(spark):
    """Return a factory that builds a DataFrame from metric series with every sample duplicated."""
    return lambda *series: table(
        spark, schemas.METRIC_SAMPLE_SCHEMA, [*itertools.chain(*series)] * 2
    )


def test_missing_metrics_yield_zero_sums_and_null_means(logs):
    logs_df = logs(
        make_log_record("extractor", 299.9),
        make_log_record("processor", 0, status="error", records=9),
        make_log_record("inference", 300),
    )
    assert sorted_rows(dashboards.compute_ingestion_metrics(logs_df)) == [
        (NOON, 1, 0, 0.0, 1, None, None)
    ]
    assert sorted_rows(dashboards.compute_processing_metrics(logs_df)) == [
        ("a", NOON, 1, 1, 0, None, None)
    ]
    assert sorted_rows(dashboards.compute_inference_metrics(logs_df)) == [
        ("unknown", at(300), 1, None, 0.0, None)
    ]


def test_counter_decrease_is_treated_as_reset(samples):
    samples_df = samples(
        make_metric_series(
            "sent_total", "a", {0: 100, 30: 130, 60: None, 90: 20, 3600: 620}
        ),
        make_metric_series("sent_total", "b", {0: 5}),
        make_metric_series("sentXtotal", "a", {0: 1, 30: 2}),
    )
    assert sorted_rows(
        dashboards.compute_counter_rates(samples_df),
        "window_start",
        "increase",
        "resets",
    ) == [
        (NOON, 50, 1),
        (at(3600), 600, 0),
    ]


def test_topic_lag_uses_latest_sample_per_consumer(samples):
    samples_df = samples(
        make_metric_series("consumer_lag", "b", {0: 99, 30: 7, 60: None}),
        make_metric_series("consumer_lag", "a", {0: 7}),
    )
    assert sorted_rows(dashboards.compute_topic_lag(samples_df)) == [
        ("unknown", NOON, 2, 14, 7, "a")
    ]


def test_requests_join_latest_non_stale_gpu_sample_per_worker(logs, samples):
    gpu_samples_df = samples(
        make_metric_series("gpu_utilization", "a", {50: 39, 100: None, 200: 100}),
        make_metric_series("gpu_utilization", "b", {0: 5}),
    )
    requests_df = logs(
        *(
            make_log_record("inference", seconds, latency_ms=int(seconds))
            for seconds in (49, 50, 110, 110.001, 200, 200)
        )
    )
    assert sorted_rows(
        dashboards.compute_gpu_load_profile(requests_df, gpu_samples_df)
    ) == [
        ("unknown", -1, 2, None, 79.5),
        ("unknown", 30, 2, None, 80.0),
        ("unknown", 100, 2, None, 200.0),
    ]


def test_lag_alert_requires_ten_minutes_above_threshold(samples):
    samples_df = samples(
        make_metric_series(
            "consumer_lag",
            "fires",
            {0: 10_001, 30: None, 599: 50_000, 600: 10_001, 7200: 10_002},
        ),
        make_metric_series(
            "consumer_lag", "too short", {0: 10_001, 599: 10_001, 600: 0}
        ),
        make_metric_series(
            "consumer_lag", "dips", {0: 10_001, 300: 10_000, 600: 10_001}
        ),
    )
    assert sorted_rows(alerts.lag_alerts(samples_df)) == [
        ("fires", NOON, at(600), at(7200), 50_000)
    ]


def test_batch_delay_alert_requires_full_baseline_window(logs):
    def make_batch_logs(instance, *latencies):
        return [
            make_log_record("processor", 200 * i, instance, latency_ms=ms)
            for i, ms in enumerate(latencies)
        ]

    logs_df = logs(
        *make_batch_logs("fires", 9999, *[100] * 10, None, 201),
        *make_batch_logs("double", *[100] * 10, 200),
        *make_batch_logs("new", *[1] * 9, 999),
    )
    assert sorted_rows(
        alerts.batch_delay_alerts(logs_df), "instance_name", "latency_ms", "baseline_ms"
    ) == [("fires", 201, 100)]


def test_error_rate_alert_does_not_fire_at_exactly_one_percent(logs):
    def make_request_logs(version, num_requests):
        return [
            make_log_record(
                "inference", 30, status="ok" if n else "error", model_version=version
            )
            for n in range(num_requests)
        ]

    alerts_df = alerts.error_rate_alerts(
        logs(*make_request_logs("quiet", 100), *make_request_logs("fires", 99))
    )
    assert set(sorted_rows(alerts_df, "model_version", "requests", "errors")) == {
        ("fires", 99, 1)
    }
    assert sorted_values(alerts_df, "window_start") == [
        at(minutes=minute) for minute in range(-4, 1)
    ]


def test_silence_alerts_include_initial_and_ongoing_gaps(logs):
    def make_poll_logs(instance, counts_by_time):
        return [
            make_log_record("extractor", seconds, instance, records=count)
            for seconds, count in counts_by_time.items()
        ]

    logs_df = logs(
        *make_poll_logs(
            "slow start", {10: 0, 60: None, 130: 5, 249.9: 5, 300: 0, 350: 5, 400: 5}
        ),
        *make_poll_logs("quick start", {0: 0, 100: 1, 200: 1}),
        *make_poll_logs("idle", {0: 0, 450: 0}),
        make_log_record("inference", 500.5),
    )
    assert sorted_rows(alerts.silence_alerts(logs_df)) == [
        ("idle", NOON, None, 500.5),
        ("quick start", at(200), None, 300.5),
        ("slow start", at(10), at(130), 120.0),
    ]
