"""Pack document chunks into training sequences with little padding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.documents import long_array, exclusive_running_sum
from threadmill.llm.packing_plan import PackingPattern, plan_recipes
from threadmill.llm.tokenizing import ID_TYPE
from threadmill.sources.scratch import Scratch

# Lengths are rounded up into at most this many buckets, which bounds the least squares problem for any window.
NUM_SIZE_BUCKETS = 512

# Chunks of each size are salted before numbering. These limits on bucket count and bucket size are approximate.
_MAX_SALT_BUCKETS = 1 << 16
_MIN_SALT_BUCKET_SIZE = 64


def pack(chunks: DataFrame, window: int = 1024) -> DataFrame:
    """Pack chunks by `length`, adding a zero-based `sequence_id` and a gapless `offset` within that sequence.

    Packing patterns are planned from the length histogram, and the n-th chunk of each size is assigned to the n-th
    slot for that size. Chunks are never split, dropped or deduplicated. Raises ValueError if a length is null or
    outside 1 to `window`. The result is independent of input row order.
    """
    spark = chunks.sparkSession
    bucket_width = -(-window // NUM_SIZE_BUCKETS)
    capacity = window // bucket_width
    length = F.col("length")
    size = F.when(
        length.between(1, window),
        F.least(F.ceil(length / bucket_width), F.lit(capacity)),
    ).otherwise(0)
    sized = chunks.drop("sequence_id", "offset").select(
        size.cast("int").alias("size"), F.struct("*").alias("piece")
    )
    sized = Scratch(spark, "pieces").keep(
        sized.withColumn("mark", F.xxhash64(F.col("piece").cast("string")))
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for row in sized.groupBy("size").count().collect():
        histogram[row["size"]] = row["count"]
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")

    slots = F.broadcast(_build_assignments(spark, plan_recipes(histogram)))
    assigned = (
        _number_pieces(sized, histogram)
        .join(slots, "size")
        .filter("number >= first_number AND number < end_number")
    )
    assigned = assigned.withColumn(
        "sequence_id",
        F.expr("first_sequence + (number - first_number) div per_sequence"),
    )
    offset = exclusive_running_sum(
        F.col("piece.length"),
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "number"),
    )
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def build_sequences(
    packed: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence, with its `ids` padded to `window` and the `lengths` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        window * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    grouped = packed.groupBy("sequence_id").agg(chunks.alias("parts"))
    return grouped.select(
        "sequence_id", padded_ids, "parts.doc_id", "parts.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def _number_pieces(sized: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Number the chunks of each size from 0, salting frequent sizes across tasks to avoid skew."""
    salt_counts = (
        histogram // max(_MIN_SALT_BUCKET_SIZE, histogram.sum() // _MAX_SALT_BUCKETS)
        + 1
    )
    salted = sized.withColumn(
        "lane", F.pmod("mark", long_array(salt_counts.tolist())[F.col("size")])
    )
    bucket_offset = exclusive_running_sum(
        F.col("count"), Window.partitionBy("size").orderBy("lane")
    )
    offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", bucket_offset.alias("lane_start"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("size", "lane").orderBy("mark")) - 1
    )
    return salted.join(F.broadcast(offsets), ["size", "lane"]).withColumn(
        "number", F.col("lane_start") + local_index
    )


def _build_assignments(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Build a lookup table from chunk number ranges to sequences, with one row per pattern and size."""
    rows, assigned, sequence_id = [], Counter(), 0
    for pattern in patterns:
        for size, per_sequence in Counter(pattern.sizes).items():
            first_number, assigned[size] = (
                assigned[size],
                assigned[size] + per_sequence * pattern.repeats,
            )
            rows.append((size, first_number, assigned[size], sequence_id, per_sequence))
        sequence_id += pattern.repeats
    columns = ["size", "first_number", "end_number", "first_sequence", "per_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
