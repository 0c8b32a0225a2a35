"""Idempotent streaming upserts into the results lake. A replayed batch has no newer row for any key, so it is a no-op."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import layouts, schemas
from threadmill.functions.text import has_text, language_code, text_or_empty
from threadmill.jobs.storage import RESULT_ORDER
from threadmill.jobs.upsert import upsert
from threadmill.operators import changes
from threadmill.operators.cleaning import normalize_text, route
from threadmill.operators.decoding import filter_valid, decode_comments, decode_results
from threadmill.operators.encoding import encode_dead_changes, encode_dead_letters
from threadmill.operators.relational import latest, semi_join
from threadmill.operators.results import enrich, with_processing_date
from threadmill.operators.scoring import (
    DEFAULT_MODEL,
    Model,
    with_features,
    with_scoring_metadata,
)
from threadmill.schemas import POSITION_COLUMNS, RESULT_COLUMNS, RESULT_KEY
from threadmill.sources.scratch import cached
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import StreamSettings, Topic, read_folder_stream
from threadmill.streaming.runtime import BatchCommitMarker, for_each_batch, start


def store_results(
    results: Topic,
    read_comments: Callable[[], DataFrame],
    lake: SnapshotTable,
    dead_letters: Topic,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Upsert the latest valid result for each comment and model version, partitioned by the comment's language.

    `read_comments` is called for every micro-batch to pick up comments created after the job started.
    """
    decoded_df = decode_results(results.read_stream(lake.spark, settings))

    def upsert_batch(batch_df: DataFrame, _: BatchCommitMarker) -> None:
        with cached(batch_df):
            comments_df = semi_join(
                read_comments(), batch_df.select(F.col("comment_id").alias("id"))
            )
            upsert(
                lake,
                enrich(latest(batch_df, RESULT_KEY, RESULT_ORDER), comments_df),
                RESULT_KEY,
                RESULT_ORDER,
            )

    return start(
        settings,
        lake=for_each_batch(
            filter_valid(decoded_df).select(*RESULT_COLUMNS, *POSITION_COLUMNS),
            settings,
            upsert_batch,
        ),
        dead_letters=dead_letters.stream_writer(encode_dead_letters(decoded_df)),
    )


def score_into_lake(
    raw: Topic,
    lake: SnapshotTable,
    dead_letters: Topic,
    settings: StreamSettings,
    model: Model = DEFAULT_MODEL,
) -> list[StreamingQuery]:
    """Validate, clean, route and score raw messages, upserting the result of each comment's latest message.

    Only the latest message per key is scored, and embeddings are never shuffled.
    """
    decoded_df = decode_comments(raw.read_stream(lake.spark, settings))
    tasks_df = route(normalize_text(filter_valid(decoded_df))).select(
        "comment_id",
        *POSITION_COLUMNS,
        "text",
        "task_type",
        language_code(F.col("language")).alias("language"),
    )

    def upsert_batch(batch_df: DataFrame, _: BatchCommitMarker) -> None:
        upsert(
            lake,
            batch_df,
            RESULT_KEY,
            POSITION_COLUMNS,
            complete=lambda latest_df: with_features(latest_df, model),
        )

    return start(
        settings,
        lake=for_each_batch(
            with_processing_date(with_scoring_metadata(tasks_df, model)),
            settings,
            upsert_batch,
        ),
        dead_letters=dead_letters.stream_writer(encode_dead_letters(decoded_df)),
    )


def score_changes_into_lake(
    comments: DataFrame,
    change_log_dir: str,
    lake: SnapshotTable,
    dead_letters: Topic,
    settings: StreamSettings,
    model: Model = DEFAULT_MODEL,
) -> list[StreamingQuery]:
    """Bootstrap a `layouts.CHANGE_LAKE` table by scoring a snapshot once, then apply CDC events from `change_log_dir`.

    Inserts and updates are scored. A delete, or an update that leaves no text, removes the result. Each
    removal is recorded in a separate tombstone table so that an older, late-arriving change can't restore the comment.
    """
    tombstones = SnapshotTable(lake.spark, f"{lake.path}/removals", layouts.TOMBSTONES)

    def add_metadata(df: DataFrame) -> DataFrame:
        return with_processing_date(
            with_scoring_metadata(
                df.withColumn("language", language_code(F.col("language"))), model
            )
        )

    def score_comments(df: DataFrame) -> DataFrame:
        return with_features(route(normalize_text(df)), model)

    def apply_changes(batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        with cached(
            add_metadata(changes.get_latest_changes(batch_df, "text", "language"))
        ) as latest_df:
            if not marker.is_in(tombstones.snapshot()):
                tombstones.append(
                    tombstones.gather(
                        latest_df.filter(~has_text(text_or_empty("text")))
                    ),
                    marker.as_properties(),
                )
            tombstone_lsns_df = (
                semi_join(tombstones.read(), latest_df.select("comment_id"))
                .groupBy("comment_id")
                .agg(F.max("lsn"))
            )
            is_outdated = (F.col("comment_id") == F.col("removed_id")) & (
                F.col("lsn") < F.col("removed_at")
            )
            updates_df = latest_df.join(
                tombstone_lsns_df.toDF("removed_id", "removed_at"),
                is_outdated,
                "left_anti",
            )
            upsert(lake, updates_df, RESULT_KEY, ["lsn"], complete=score_comments)

    snapshot = lake.snapshot()
    if snapshot.version == 0:
        initial_df = comments.selectExpr(
            "id AS comment_id", "text", "language", "CAST(NULL AS BIGINT) AS lsn"
        )
        snapshot.commit(
            add=lake.stage(score_comments(lake.cluster(add_metadata(initial_df)))),
            properties={"snapshot_scored": True},
        )

    changes_df = read_folder_stream(
        lake.spark, change_log_dir, schemas.CHANGE_SCHEMA, settings
    )
    return start(
        settings,
        lake=for_each_batch(changes_df.drop("before_row"), settings, apply_changes),
        dead_letters=dead_letters.stream_writer(
            encode_dead_changes(changes.check(changes_df))
        ),
    )
