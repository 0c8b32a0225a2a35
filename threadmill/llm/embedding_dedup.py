"""Near-duplicate detection on embeddings, using LSH for candidate pairs and exact cosine similarity to verify them."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import lengths_to_offsets
from threadmill.llm.components import connected_components
from threadmill.llm.cross_polytope import CrossPolytopeLSH, l2_normalize
from threadmill.llm.documents import MAX_ID, join_totals
from threadmill.sources.scratch import Scratch

_VECTOR_BATCH_SIZE = 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_size: int = 512,
) -> DataFrame:
    """Cluster `(vec_id, embedding)` rows and return `(vec_id, n_links, component_id, kept)`, dropping other columns.

    Two vectors are linked if they have the same dimension and `within` value, share a bucket, and have a cosine
    similarity of at least `min_cosine` in double precision. `component_id` is the minimum id in the connected
    component, and that vector is marked `kept`. A vector is invalid and gets no links if it is null, empty or zero,
    contains a null or non-finite element, or has a null `within`. Rows with the same id are deduplicated to their
    minimum valid vector; null ids sort last.

    Exact duplicates are hashed and compared once. Large buckets are split into tiles of about `tile_size` by
    `tile_size` pairs, and each tile returns counts and a spanning forest instead of its pairs. No candidate is
    dropped, so runtime is quadratic in the size of a cluster of distinct but similar vectors.
    """
    scratch = Scratch(embeddings.sparkSession, "vectors")
    vectors = scratch.keep(
        _deduplicate_by_id(embeddings, F.col(within) if within else F.lit(0))
    )
    distinct = vectors.filter("vector IS NOT NULL").groupBy("scope", "vector")
    distinct = distinct.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = scratch.keep(
        distinct.withColumn("codes", _bucket_codes(F.col("vector"), hashing))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_tiles(batch, hashing, min_cosine) for batch in batches)

    matches = scratch.keep(
        _build_tiles(nodes, hashing, tile_size).mapInArrow(
            verify, "node long, links long, hub long"
        )
    )
    link_counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    ids = nodes.select("node", F.col("node").alias("first_id"))
    clusters = connected_components(
        ids, matches.select("node", "hub").toDF("left", "right")
    )
    labelled = link_counts.join(clusters, "node").select(
        "scope", "vector", n_links.alias("n_links"), "component_id"
    )

    vec_id = F.col("id")
    component_id = F.coalesce("component_id", "id")
    return vectors.join(labelled, ["scope", "vector"], "left").select(
        F.nullif(vec_id, F.lit(MAX_ID)).alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.nullif(component_id, F.lit(MAX_ID)).alias("component_id"),
        (vec_id == component_id).alias("kept"),
    )


def _deduplicate_by_id(embeddings: DataFrame, scope: Column) -> DataFrame:
    """Return one `(id, scope, vector)` row per id, with null `scope` and `vector` if the id has no valid vector."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        scope.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    content = F.when(is_valid, F.struct(scope.alias("scope"), vector.alias("vector")))
    keyed = embeddings.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(MAX_ID)), content
    ).toDF("id", "content")
    return (
        keyed.groupBy("id")
        .agg(F.min("content").alias("content"))
        .select("id", "content.*")
    )


def _bucket_codes(vector: Column, hashing: CrossPolytopeLSH) -> Column:
    codes_per_vector = hashing.tables * hashing.probes

    @F.arrow_udf("array<long>")
    def bucket_codes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(indices, len(indices) // _VECTOR_BATCH_SIZE + 1):
                codes[rows] = hashing.buckets(
                    vectors.take(rows).flatten().to_numpy().reshape(-1, length)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * codes_per_vector,
            codes.ravel(),
        )

    return bucket_codes(vector)


def _build_tiles(
    nodes: DataFrame, hashing: CrossPolytopeLSH, tile_size: int
) -> DataFrame:
    """Collect each tile's `members`. Rows are the vectors in their primary bucket; columns are all that probe it.

    Bucket sizes are computed from ids alone. Vectors are only shuffled to buckets that contain a candidate pair.
    """
    probes = nodes.select("node", "scope", F.posexplode("codes").alias("place", "code"))
    probes = probes.withColumn("table", F.floor(F.col("place") / hashing.probes))
    is_primary = F.col("place") % hashing.probes == 0
    probes = probes.select(
        "node",
        "table",
        F.xxhash64("scope", "table", "code").alias("bucket"),
        is_primary.alias("home"),
    )
    bucket_sizes = probes.groupBy("bucket").agg(
        F.count_if("home").alias("residents"), F.count("*").alias("visitors")
    )
    candidates = join_totals(
        probes, bucket_sizes.filter("residents > 0 AND visitors > 1"), "bucket"
    )

    height, width = (
        F.ceil(F.col(count_column) / tile_size)
        for count_column in ("residents", "visitors")
    )
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.when(
        F.col("home"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    tiles = F.array_union(row_tiles, F.sequence(column, height * width - 1, width))
    assignments = candidates.withColumn("tile", F.explode(tiles)).select(
        "bucket",
        "table",
        "tile",
        "node",
        (F.col("home") & (F.floor(F.col("tile") / width) == row)).alias("as_row"),
        (F.col("tile") % width == column).alias("as_column"),
    )
    members = F.collect_list(
        F.struct("node", "copies", "as_row", "as_column", "vector", "codes")
    )
    grouped = assignments.join(nodes, "node").groupBy(
        "bucket", "table", "tile", "scope", F.size("vector")
    )
    return grouped.agg(members.alias("members")).select("table", "members")


def _verify_tiles(
    batch: pa.RecordBatch, hashing: CrossPolytopeLSH, min_cosine: float
) -> pa.RecordBatch:
    """For each vector with new links in a tile, return their count and the minimum node of its tile-local component."""
    *scalar_fields, vectors, codes = batch["members"].flatten().flatten()
    nodes, copies, as_row, as_column = (
        field.to_numpy(zero_copy_only=False) for field in scalar_fields
    )
    codes = codes.flatten().to_numpy().reshape(-1, hashing.tables, hashing.probes)
    elements = vectors.flatten().to_numpy()
    vector_offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    tile_offsets = lengths_to_offsets(
        batch["members"].value_lengths().to_numpy()
    ).tolist()

    results = [np.empty((3, 0), np.int64)]
    for table, (start, end) in zip(batch["table"].to_pylist(), pairwise(tile_offsets)):
        tile = slice(start, end)
        ids = nodes[tile]
        rows = np.flatnonzero(as_row[tile])
        columns = np.flatnonzero(as_column[tile])
        unit_vectors = l2_normalize(
            elements[vector_offsets[start] : vector_offsets[end]].reshape(
                end - start, -1
            )
        )
        is_match = (unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine) & (
            ids[rows, None] < ids[columns]
        )
        if is_match.any():
            left, right = np.nonzero(is_match)
            left, right = _filter_unseen_pairs(
                rows[left], columns[right], codes[tile, :table]
            )
            links = np.bincount(left, copies[tile][right], len(ids)) + np.bincount(
                right, copies[tile][left], len(ids)
            )
            results.append(
                np.stack(
                    [ids, links.astype(np.int64), _min_component_ids(ids, left, right)]
                )[:, links > 0]
            )
    return pa.record_batch(
        list(np.ascontiguousarray(np.hstack(results))), ["node", "links", "hub"]
    )


def _filter_unseen_pairs(
    left: np.ndarray, right: np.ndarray, earlier_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier hash table, so each pair is counted once without a shuffle."""
    for codes in earlier_codes.swapaxes(0, 1):
        is_unseen = (codes[left, :1] != codes[right]).all(axis=1)
        left, right = left[is_unseen], right[is_unseen]
    return left, right


def _min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each member's connected component, given edges as indices into `ids`."""
    order = np.argsort(ids)
    ranks = np.argsort(order)
    left = ranks[left]
    right = ranks[right]
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return ids[order[roots[ranks]]]
