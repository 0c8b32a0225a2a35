"""Change data capture (CDC) log operators: inserts (`c`), snapshot reads (`r`), updates (`u`) and deletes (`d`).

A comment's changes are ordered only by log sequence number (`lsn`). Records may be late or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.cleaning import normalize_text
from threadmill.operators.decoding import filter_valid
from threadmill.operators.extraction import compute_high_water_mark
from threadmill.operators.relational import latest, semi_join
from threadmill.operators.sequences import (
    Ordering,
    max_before,
    next_value,
    sum_before,
    with_running_aggregates,
)

ROW_FIELDS = ("user_id", "text", "created_at", "language", "metadata")


def fault() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    op = F.col("op")
    return F.when(op.isNull() | ~op.isin("c", "r", "u", "d"), "unknown_op").when(
        (op != "d") & F.col("after_row").isNull(), "missing_after_row"
    )


def check(changes: DataFrame) -> DataFrame:
    """Validate each change, adding the error from `fault` as `reason`."""
    return changes.withColumn("reason", fault())


def flatten(changes: DataFrame) -> DataFrame:
    """Flatten valid changes into a `deleted` flag and the comment's new `ROW_FIELDS`, which are null for deletes."""
    is_delete = F.col("op") == "d"
    row_columns = (
        F.when(~is_delete, F.col("after_row")[name]).alias(name) for name in ROW_FIELDS
    )
    return filter_valid(check(changes)).select(
        "comment_id", "lsn", "committed_at", is_delete.alias("deleted"), *row_columns
    )


def get_latest_changes(changes: DataFrame, *fields: str) -> DataFrame:
    """Return each comment's latest change with its `lsn`, `deleted` flag and the requested row fields."""
    return latest(
        flatten(changes).select("comment_id", "lsn", "deleted", *fields),
        ["comment_id"],
        ["lsn"],
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Return the current row of every comment in the log whose latest change is not a delete."""
    return (
        get_latest_changes(changes, *ROW_FIELDS)
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return the `comment_id` of every comment whose latest change is a delete."""
    latest_states = (
        flatten(changes)
        .groupBy("comment_id")
        .agg(F.max_by("deleted", "lsn").alias("deleted"))
    )
    return latest_states.filter("deleted").select("comment_id")


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of changed comments. Each version is valid from its commit to the next change's."""
    distinct_changes = (
        flatten(changes)
        .select("comment_id", "lsn", "committed_at", "deleted", "text", "language")
        .distinct()
    )
    history = with_running_aggregates(
        distinct_changes,
        Ordering.by_number(["comment_id"], "lsn", block_bits=20),
        earlier_versions=sum_before((~F.col("deleted")).cast("int")),
        valid_to=next_value(F.col("committed_at"), "lsn"),
        next_deleted=next_value(F.col("deleted"), "lsn"),
    )
    return history.filter(~F.col("deleted")).select(
        "comment_id",
        "lsn",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        "text",
        "language",
        F.col("committed_at").alias("valid_from"),
        "valid_to",
        F.coalesce("next_deleted", F.lit(False)).alias("ended_by_delete"),
    )


def find_changed_texts(changes: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the normalized `text` of each comment that needs rescoring, with a `reason` of `new` or `edited`.

    `comments` is the base snapshot for the log. Only rows referenced by the log are normalized and shuffled.
    """
    current = normalize_text(get_latest_changes(changes, "text"))
    affected = normalize_text(
        semi_join(comments, changes.select(F.col("comment_id").alias("id")))
    )
    previous = affected.select(
        F.col("id").alias("comment_id"), F.col("text").alias("old_text")
    )
    changed = current.join(previous, "comment_id", "left").filter(
        ~F.col("text").eqNullSafe(F.col("old_text"))
    )
    reason = F.when(F.col("old_text").isNull(), "new").otherwise("edited")
    return changed.select("comment_id", reason.alias("reason"), "text")


def find_missed_inserts(changes: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the inserts that a polling extractor misses, each with the cursor that had already passed it.

    The cursor starts at the high-water mark of the `comments` snapshot and advances as inserts are
    committed. Inserts with the same commit time become visible together, so none causes another to be skipped.
    """
    inserts = (
        changes.filter(F.col("op") == "c")
        .select("lsn", "comment_id", "after_row.created_at", "committed_at")
        .filter(F.col("created_at").isNotNull())
        .distinct()
    )
    position = F.struct("created_at", F.col("comment_id").alias("id"))
    max_positions = inserts.groupBy("committed_at").agg(
        F.max(position).alias("reached")
    )
    running_max = with_running_aggregates(
        max_positions,
        Ordering.by_time([], "committed_at"),
        passed=max_before(F.col("reached")),
    )

    high_water_mark = F.struct(
        F.col("last_created_at").alias("created_at"), F.col("last_id").alias("id")
    )
    initial_cursor = compute_high_water_mark(comments).select(high_water_mark).scalar()
    cursors = running_max.select(
        "committed_at", F.greatest("passed", initial_cursor).alias("cursor")
    )
    missed = inserts.join(cursors, "committed_at").filter(position <= F.col("cursor"))
    return missed.select(
        *inserts.columns,
        F.col("cursor.created_at").alias("cursor_created_at"),
        F.col("cursor.id").alias("cursor_id")
    )
