"""Sessionization of each user's toxic comments by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.times import floor_time, to_micros, micros_between
from threadmill.functions.word_lists import is_toxic
from threadmill.operators.scoring import with_word_scores

SESSION_GAP = timedelta(minutes=30)
SESSION_COLUMNS = ("user_id", "started_at", "ended_at", "toxic_count")


def build_toxic_spans(comments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each user's toxic comments into partial sessions, one per time bucket of length `gap`.

    Comments in a bucket always share a session, so this is lossless and reduces even hot keys to one row per bucket.
    """
    buckets = (
        with_word_scores(comments)
        .filter(is_toxic())
        .groupBy("user_id", floor_time("created_at", gap))
    )
    spans = buckets.agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("toxic_count"),
    )
    return spans.select(*SESSION_COLUMNS)


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans or existing sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", micros_between(prev_max_end, "started_at") > to_micros(gap)
    )
    sessionized = flagged.withColumn("_session", F.count_if("_opens").over(user_window))
    sessions = sessionized.groupBy("user_id", "_session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("toxic_count").alias("toxic_count"),
    )
    return sessions.drop("_session")
