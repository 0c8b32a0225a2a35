"""Read the comments table in cursor order and convert its rows to events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.json_values import json_or_empty_object
from threadmill.functions.text import language_or_undetermined, text_or_empty
from threadmill.functions.times import floor_div, utc_date
from threadmill.operators.sequences import with_row_index
from threadmill.sources.cursor import Cursor

INITIAL_CURSOR = Cursor()
PAGE_SIZE = 10_000
ID_WINDOW = 1_000_000


def filter_after_cursor(
    comments: DataFrame, cursor: Cursor = INITIAL_CURSOR, until: Cursor | None = None
) -> DataFrame:
    """Return the comments strictly after `cursor`, up to and including `until`."""
    pending = comments.filter(cursor.is_passed())
    return pending if until is None else pending.filter(~until.is_passed())


def to_events(comments: DataFrame) -> DataFrame:
    """Convert comments to events: rename `id` to `comment_id` and fill nulls in text, language and metadata."""
    return comments.withColumnRenamed("id", "comment_id").withColumns(
        {
            "text": text_or_empty("text"),
            "language": language_or_undetermined(F.col("language")),
            "metadata": json_or_empty_object(F.col("metadata")),
        }
    )


def compute_high_water_mark(
    comments: DataFrame, cursor: Cursor = INITIAL_CURSOR
) -> DataFrame:
    """Return one row with the count of comments after `cursor` and the cursor position after reading them."""
    high_water_mark = F.coalesce(
        F.max(F.struct("created_at", "id")), cursor.as_struct()
    )
    return filter_after_cursor(comments, cursor).agg(
        high_water_mark["created_at"].alias("last_created_at"),
        high_water_mark["id"].alias("last_id"),
        F.count("*").alias("comment_count"),
    )


def get_keyset_page(
    comments: DataFrame, cursor: Cursor, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next `size` comments after `cursor`, numbered within the page by `row_no`."""
    page = filter_after_cursor(comments, cursor).orderBy("created_at", "id").limit(size)
    row_no = F.row_number().over(Window.orderBy("created_at", "id"))
    return page.select(
        "id",
        row_no.alias("row_no"),
        *(name for name in comments.columns if name != "id"),
    )


def page_cursors(
    comments: DataFrame, cursor: Cursor = INITIAL_CURSOR, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the bounds of every page after `cursor`, so that pages can be fetched in parallel."""
    positions = filter_after_cursor(comments, cursor).select("created_at", "id")
    indexed = with_row_index(positions, [], ["created_at", "id"], "row_index")
    position = F.struct("created_at", "id")
    first, last = F.min(position), F.max(position)
    return indexed.groupBy(
        (floor_div(F.col("row_index"), size) + 1).alias("page_no")
    ).agg(
        F.count("*").alias("comment_count"),
        first["created_at"].alias("first_created_at"),
        first["id"].alias("first_id"),
        last["created_at"].alias("last_created_at"),
        last["id"].alias("last_id"),
    )


def with_shard(comments: DataFrame, id_window: int = ID_WINDOW) -> DataFrame:
    """Add the backfill shard columns `shard_date` (UTC) and `id_window`."""
    return comments.withColumns(
        {
            "shard_date": utc_date("created_at"),
            "id_window": floor_div(F.col("id"), id_window),
        }
    )


def summarize_shards(sharded: DataFrame) -> DataFrame:
    """Return the size and id range of each shard, for validating a backfill against its source."""
    return sharded.groupBy("shard_date", "id_window").agg(
        F.count("*").alias("comment_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.octet_length("text")).alias("text_bytes"),
    )
