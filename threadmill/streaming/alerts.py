"""Streaming alert tables over logs and metrics that match the batch rules regardless of arrival order.

A watermark would drop late data, so each rule's input events (facts) are stored in a table partitioned by hour.
For each service in a micro-batch, the batch rule is re-evaluated from an *anchor* before the earliest new fact: a
point from which the rule needs no earlier data, such as a healthy sample. A small table stores one anchor per
service and time bucket, so the cost depends on how late the data is, not on the length of the history.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import schemas
from threadmill.functions.times import (
    DASHBOARD_WINDOW,
    HOUR,
    floor_div,
    floor_to,
    to_micros,
    utc_date,
)
from threadmill.operators import alerts as rules
from threadmill.operators.dashboards import UNKNOWN
from threadmill.sources.scratch import cached
from threadmill.sources.snapshot_table import TableLayout, SnapshotTable
from threadmill.sources.topics import StreamSettings, read_folder_stream
from threadmill.streaming.runtime import BatchCommitMarker, for_each_batch, start

_MIN_TIME = -(2**62)


@dataclass(frozen=True)
class StreamingAlertRule:
    """A batch alert rule and the settings needed to evaluate it incrementally. Conditions are SQL expressions.

    `judge` evaluates the `source` rows that match `relevant`. For each `key`, alerts with an `alert_time` at or after an
    anchor must depend only on the facts since the `anchors`-th most recent anchor. A fact may affect alerts up to `reach`
    before its event `time`. Rows matching `pending` depend on the log's latest event time and are updated by `finish`.
    """

    relevant: str
    judge: Callable[[DataFrame], DataFrame]
    alert_schema: str
    alert_time: str
    source: str = schemas.SERVICE_LOG_SCHEMA
    time: str = "logged_at"
    key: str = "instance_name"
    is_anchor: str = "true"
    anchors: int = 1
    slot: timedelta = HOUR
    reach: timedelta = timedelta(0)
    pending: str = "false"
    finish: Callable[[DataFrame, Column], DataFrame] = (
        lambda alerts_df, log_end: alerts_df
    )
    has_fired: str = "true"


def error_rate_rule(
    threshold_percent: float = rules.ERROR_THRESHOLD_PERCENT,
) -> StreamingAlertRule:
    """Build the streaming rule for `error_rate_alerts`, including open windows."""
    return StreamingAlertRule(
        relevant="stage = 'inference'",
        judge=lambda logs_df: rules.error_rate_alerts(logs_df, threshold_percent),
        alert_schema="model_version string, window_start timestamp, requests bigint, errors bigint, error_rate double",
        alert_time="window_start",
        key="model_version",
        slot=rules.WINDOW_STEP,
        reach=DASHBOARD_WINDOW,
    )


def lag_rule(
    threshold: int = rules.LAG_THRESHOLD,
    min_duration: timedelta = rules.LAG_MIN_DURATION,
) -> StreamingAlertRule:
    """Build the streaming rule for `lag_alerts`. Samples at or below the threshold are anchors, as no breach spans one."""
    return StreamingAlertRule(
        relevant="metric = 'consumer_lag' AND reading IS NOT NULL",
        judge=lambda samples_df: rules.lag_alerts(samples_df, threshold, min_duration),
        alert_schema=(
            "instance_name string, started_at timestamp, fired_at timestamp, last_seen_at timestamp, peak_lag bigint"
        ),
        alert_time="started_at",
        source=schemas.METRIC_SAMPLE_SCHEMA,
        time="sampled_at",
        is_anchor=f"reading <= {threshold:d}",
    )


def batch_delay_rule(
    baseline_batches: int = rules.BASELINE_BATCHES, factor: float = rules.DELAY_FACTOR
) -> StreamingAlertRule:
    """Build the streaming rule for `batch_delay_alerts`. Each anchor is a batch, so the lookback covers a full baseline."""
    return StreamingAlertRule(
        relevant="stage = 'processor' AND latency_ms IS NOT NULL",
        judge=lambda logs_df: rules.batch_delay_alerts(
            logs_df, baseline_batches, factor
        ),
        alert_schema="log_id bigint, instance_name string, logged_at timestamp, latency_ms bigint, baseline_ms double",
        alert_time="logged_at",
        anchors=baseline_batches + 1,
        slot=DASHBOARD_WINDOW,
    )


def silence_rule(threshold: timedelta = rules.SILENCE_THRESHOLD) -> StreamingAlertRule:
    """Build the streaming rule for `silence_alerts`.

    Each extractor's open silent period is stored so that logs from other services can trigger its alert.
    """
    return StreamingAlertRule(
        relevant="stage = 'extractor'",
        judge=lambda logs_df: rules.find_silent_periods(logs_df, threshold),
        alert_schema="instance_name string, silent_from timestamp, resumed_at timestamp, silent_seconds double",
        alert_time="silent_from",
        is_anchor="records > 0",
        pending="resumed_at IS NULL",
        finish=rules.with_silent_seconds,
        has_fired=f"silent_seconds >= {threshold.total_seconds()}",
    )


class StreamingAlertStore:
    """One rule's alert, fact and anchor tables under `path`. Each rule configuration needs its own directory."""

    def __init__(self, spark: SparkSession, path: str, rule: StreamingAlertRule):
        self.rule = rule
        self.table = SnapshotTable(
            spark,
            f"{path}/alerts",
            TableLayout(f"{rule.alert_schema}, day date", ("day",)),
        )
        facts_layout = TableLayout(
            f"{rule.source}, hour bigint",
            partition_by=("hour",),
            cluster_by=(rule.time,),
        )
        self._facts = SnapshotTable(spark, f"{path}/facts", facts_layout)
        self._anchors = SnapshotTable(
            spark,
            f"{path}/anchors",
            TableLayout("service string, slot bigint, anchor bigint"),
        )

    def read(self) -> DataFrame:
        """Return the fired alerts for all data processed so far."""
        return self.table.read().filter(self.rule.has_fired).drop("day")

    def record(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Process a micro-batch of the rule's source. Each table stores the commit marker, so any step is safe to retry."""
        rule, snapshot = self.rule, self.table.snapshot()
        if marker.is_in(snapshot):
            return
        max_event_time = F.greatest(
            F.max(self._time()), F.lit(snapshot.properties.get("log_end", _MIN_TIME))
        )
        log_end = batch_df.select(max_event_time).first()[0]
        facts_df = batch_df.filter(rule.relevant).withColumn(
            rule.key, F.coalesce(rule.key, F.lit(UNKNOWN))
        )
        self._remember(facts_df, marker)

        with cached(self._restarts(facts_df)) as bounds_df:
            in_recompute_range = F.coalesce(
                F.unix_micros(rule.alert_time) >= F.col("alerts_from"), F.lit(False)
            )
            existing_df = snapshot.read_located().join(bounds_df, rule.key, "left")
            affected_files = (
                snapshot.files_of(
                    existing_df.filter(in_recompute_range | F.expr(rule.pending))
                )
                if snapshot.paths
                else []
            )
            retained_df = (
                self.table.read_paths(affected_files)
                .join(bounds_df, rule.key, "left")
                .filter(~in_recompute_range)
            )
            recomputed_df = (
                rule.judge(self._facts_since(bounds_df))
                .join(bounds_df, rule.key)
                .filter(in_recompute_range)
            )
            alerts_df = retained_df.unionByName(
                recomputed_df.withColumn("day", utc_date(rule.alert_time)),
                allowMissingColumns=True,
            )
            staged_paths = self.table.stage(
                self.table.gather(
                    rule.finish(alerts_df, F.timestamp_micros(F.lit(log_end)))
                )
            )
        snapshot.commit(
            add=staged_paths,
            retire=affected_files,
            properties={**marker.as_properties(), "log_end": log_end},
        )

    def _time(self) -> Column:
        return F.unix_micros(self.rule.time)

    def _remember(self, facts_df: DataFrame, marker: BatchCommitMarker) -> None:
        buckets = facts_df.groupBy(
            F.col(self.rule.key).alias("service"),
            floor_to(self._time(), to_micros(self.rule.slot)),
        )
        anchors_df = buckets.agg(
            F.min(F.when(F.expr(self.rule.is_anchor), self._time()))
        ).toDF("service", "slot", "anchor")
        facts_with_hour_df = facts_df.withColumn(
            "hour", floor_div(self._time(), to_micros(HOUR))
        )
        for table, df in (
            (self._facts, facts_with_hour_df),
            (self._anchors, self._unknown(anchors_df)),
        ):
            if not marker.is_in(table.snapshot()):
                table.append(table.gather(df), marker.as_properties())

    def _unknown(self, anchors_df: DataFrame) -> DataFrame:
        """Return the time buckets that are new or have just received their first anchor."""
        incoming_df, existing_df = (
            df.withColumn("empty", F.isnull("anchor"))
            for df in (anchors_df, self._anchors.read())
        )
        return incoming_df.join(existing_df, ["service", "slot", "empty"], "left_anti")

    def _restarts(self, facts_df: DataFrame) -> DataFrame:
        """Return, for each key in `facts_df`, the start times for recomputing alerts and for reading facts."""
        rule, anchor = self.rule, F.col("anchor")
        affected_services_df = facts_df.groupBy(F.col(rule.key).alias("service")).agg(
            F.min(self._time()).alias("oldest")
        )
        eligible_anchor = F.when(
            anchor < F.col("oldest") - to_micros(rule.reach), anchor
        )
        history_df = (
            self._anchors.read()
            .join(affected_services_df, "service")
            .withColumn("anchor", eligible_anchor)
        )
        ranked_df = history_df.withColumn(
            "back",
            F.row_number().over(Window.partitionBy("service").orderBy(anchor.desc())),
        )
        lookback_start = F.max(F.when(F.col("back") == rule.anchors, anchor))
        return ranked_df.groupBy(F.col("service").alias(rule.key)).agg(
            F.when(lookback_start.isNotNull(), F.max(anchor))
            .otherwise(_MIN_TIME)
            .alias("alerts_from"),
            F.coalesce(lookback_start, F.min("slot")).alias("facts_from"),
        )

    def _facts_since(self, bounds_df: DataFrame) -> DataFrame:
        min_event_time = F.lit(bounds_df.select(F.min("facts_from")).first()[0]).cast(
            "bigint"
        )
        recent_df = self._facts.read().filter(
            F.col("hour") >= floor_div(min_event_time, to_micros(HOUR))
        )
        recent_df = recent_df.filter(
            F.col(self.rule.time) >= F.timestamp_micros(min_event_time)
        )
        return (
            recent_df.join(bounds_df, self.rule.key)
            .filter(self._time() >= F.col("facts_from"))
            .select(*recent_df.columns)
        )


def start_alert_stream(
    spark: SparkSession,
    source_dir: str,
    store: StreamingAlertStore,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Start a stream that updates the alerts from the logs or metric samples arriving in `source_dir`."""
    stream_df = read_folder_stream(spark, source_dir, store.rule.source, settings)
    return start(settings, alerts=for_each_batch(stream_df, settings, store.record))
