"""Cosine nearest-neighbour search over `(comment_id, embedding)` rows with unique ids and valid embeddings."""

import math
import warnings
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from threadmill.functions.embedding import EMBEDDING_SIZE
from threadmill.functions.vectors import (
    is_valid_embedding,
    to_lists,
    to_matrix,
    normalize_rows,
)
from threadmill.operators.results import get_latest_results
from threadmill.sources.scratch import Scratch, materialize

# Similarities are ranked at this decimal precision, with ties broken by ascending id.
TIE_DECIMALS = 9

# Random projection trees (one sort each) per round of the approximate search, and the target leaf size.
SORTS_PER_ROUND = 4
LEAF_ROWS = 128
# Minimum number of neighbours retained per comment between rounds, used to find further candidates.
GRAPH_DEGREE = 12
# Number of comments sampled for exact search to estimate recall.
RECALL_PROBES = 256
# Recall is estimated from a sample, so it must exceed the target by this many standard errors.
RECALL_MARGIN = 3
# Target block size for the exact all-pairs search.
BLOCK_ROWS = 16_384

_SORTED_ROWS_PER_TASK = 100_000
# Candidate blocks compared with each query block per shuffle, and query rows per in-memory similarity matrix.
_BLOCKS_PER_PASS = 4
_QUERIES_AT_ONCE = 256

_MATCH = "comment_id bigint, neighbour_id bigint, similarity double, rounded double"


def get_results_with_embeddings(
    results: DataFrame, model_version: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the latest results for `model_version` that have a valid embedding."""
    return get_latest_results(results, model_version).filter(
        is_valid_embedding(F.col("embedding"), size)
    )


def _make_knn_matcher(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an executor-side function that finds each query's `count` nearest candidates, excluding self-matches."""

    def match_knn(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids = queries["comment_id"].to_numpy()
        candidate_ids = candidates["comment_id"].to_numpy()
        rows = columns = np.empty(0, np.intp)
        similarities = np.empty(0)
        if len(queries) and len(candidates):
            cosines = (
                normalize_rows(to_matrix(queries["embedding"]))
                @ normalize_rows(to_matrix(candidates["embedding"])).T
            )
            # Keep one extra candidate for the self-match, with a tolerance to retain possible ties.
            kth = max(len(candidates) - count - 1, 0)
            rows, columns = np.nonzero(
                cosines >= np.partition(cosines, kth)[:, [kth]] - 10.0**-TIE_DECIMALS
            )
            not_self = query_ids[rows] != candidate_ids[columns]
            rows, columns = rows[not_self], columns[not_self]
            sort_order = np.lexsort(
                (
                    candidate_ids[columns],
                    -cosines[rows, columns].round(TIE_DECIMALS),
                    rows,
                )
            )
            top_k = sort_order[np.arange(len(rows)) - rows.searchsorted(rows) < count]
            rows, columns = rows[top_k], columns[top_k]
            similarities = cosines[rows, columns]
        return pa.table(
            {
                "comment_id": query_ids[rows],
                "neighbour_id": candidate_ids[columns],
                "similarity": similarities,
                "rounded": similarities.round(TIE_DECIMALS),
            }
        )

    return match_knn


def _keep_top_k(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("comment_id").orderBy(
        F.desc("rounded"), "neighbour_id"
    )
    return matches.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= count
    )


def exact_neighbours(
    vectors: DataFrame, probe_order: list[Column], probes: int, count: int
) -> DataFrame:
    """Find the `count` nearest neighbours of each of the first `probes` comments by `probe_order`, in one scan."""
    queries = (
        vectors.orderBy(*probe_order)
        .limit(probes)
        .select("comment_id", "embedding")
        .toArrow()
    )
    match_knn = _make_knn_matcher(count)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_knn(queries, pa.table(batch)).to_batches()

    matches = vectors.select("comment_id", "embedding").mapInArrow(
        search_partition, _MATCH
    )
    return _keep_top_k(matches, count).select(
        "comment_id", "place", "neighbour_id", "similarity"
    )


def find_exact_neighbours(vectors: DataFrame, count: int) -> DataFrame:
    """Find the `count` nearest neighbours of every comment with a blockwise all-pairs comparison.

    Runtime is quadratic in the number of comments. Each task holds two blocks, and only the running top-k matches are
    kept between passes, so memory use is constant and disk use is linear.
    """
    match_knn = _make_knn_matcher(count)

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        offsets = range(0, max(len(queries), 1), _QUERIES_AT_ONCE)
        return pa.concat_tables(
            match_knn(queries.slice(offset, _QUERIES_AT_ONCE), candidates)
            for offset in offsets
        )

    scratch = Scratch(vectors.sparkSession, "exact-neighbours")
    graph = None
    num_blocks = vectors.count() // BLOCK_ROWS + 1

    def group_tiles(shifts: tuple[int, ...], rotate: bool) -> GroupedData:
        """Replicate rows per shift and group by tile. Queries keep their block; candidates rotate by each shift."""
        replicas = vectors.select(
            "comment_id",
            "embedding",
            F.posexplode(F.lit(list(shifts))).alias("turn", "shift"),
        )
        base_block = F.pmod(F.xxhash64("comment_id"), F.lit(num_blocks))
        block = (base_block + F.col("shift")) % num_blocks if rotate else base_block
        tiles = replicas.select(
            "comment_id",
            "embedding",
            (block * len(shifts) + F.col("turn")).alias("tile"),
        )
        return tiles.repartition(num_blocks * len(shifts), "tile").groupBy("tile")

    for shifts in batched(range(num_blocks), _BLOCKS_PER_PASS):
        matches = (
            group_tiles(shifts, rotate=False)
            .cogroup(group_tiles(shifts, rotate=True))
            .applyInArrow(search_tile, _MATCH)
        )
        if graph is not None:
            matches = matches.union(graph.drop("place"))
        prev_graph = graph
        graph = scratch.keep(_keep_top_k(matches, count))
        if prev_graph is not None:
            scratch.release(prev_graph)
    return graph.select(
        "comment_id", "place", "neighbour_id", F.col("rounded").alias("similarity")
    )


def find_similar_to_toxic(
    results: DataFrame, model_version: str, probes: int = 20, count: int = 10
) -> DataFrame:
    """Find the exact nearest neighbours of the most toxic comments, for moderator review."""
    vectors = materialize(
        get_results_with_embeddings(results, model_version).select(
            "comment_id", "toxicity", "embedding"
        )
    )
    neighbours = exact_neighbours(
        vectors, [F.desc("toxicity"), F.asc("comment_id")], probes, count
    )
    return neighbours.withColumnRenamed("comment_id", "probe_id")


def find_approximate_neighbours(
    vectors: DataFrame, count: int = 5, recall: float = 0.9, max_rounds: int = 20
) -> DataFrame:
    """Find up to `count` approximate nearest neighbours per comment, meeting the target `recall`.

    Each round compares a comment with those sharing its leaves in random projection trees, and with its neighbours'
    neighbours (NN-Descent; Dong, Charikar and Li, 2011). The number of pairs per comment is fixed regardless of the
    data. Rounds continue until the sampled recall meets the target. If `max_rounds` is exhausted, e.g. on large
    unclustered data, this warns and falls back to `find_exact_neighbours`. Similarities are true cosines, not estimates.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    vectors = scratch.keep(vectors.select("comment_id", "embedding"))
    truth = exact_neighbours(
        vectors, [F.xxhash64("comment_id")], RECALL_PROBES, count
    ).groupBy("comment_id")
    truth = scratch.keep(
        truth.agg(F.count("*").alias("wanted"), F.min("similarity").alias("least"))
    )

    degree = max(GRAPH_DEGREE, 2 * count)
    graph = None
    recall_bound = 0.0
    for seed in range(max_rounds):
        matches = _match_within_leaves(vectors, degree, seed)
        if graph is not None:
            matches = matches.union(
                _match_through_neighbours(vectors, graph, degree)
            ).union(graph.drop("place"))
        pairs = matches.groupBy("comment_id", "neighbour_id").agg(
            F.max("rounded").alias("similarity")
        )
        prev_graph = graph
        graph = scratch.keep(
            _keep_top_k(pairs.withColumn("rounded", F.col("similarity")), degree)
        )
        if prev_graph is not None:
            scratch.release(prev_graph)
        if (recall_bound := _recall(graph, truth)) >= recall:
            return graph.filter(F.col("place") <= count).select(
                "comment_id", "place", "neighbour_id", "similarity"
            )

    warnings.warn(
        f"the recall is only {recall_bound:.2f} after {max_rounds} rounds; comparing all pairs",
        stacklevel=2,
    )
    if graph is not None:
        scratch.release(graph)
    return find_exact_neighbours(vectors, count)


def _recall(graph: DataFrame, truth: DataFrame) -> float:
    """Return a lower confidence bound on recall: the mean over probes minus `RECALL_MARGIN` standard errors."""
    probe_matches = graph.join(F.broadcast(truth), "comment_id").filter(
        F.col("place") <= F.col("wanted")
    )
    hits = F.count_if(F.col("similarity") >= F.col("least") - 10.0**-TIE_DECIMALS)
    probes = truth.join(
        probe_matches.groupBy("comment_id").agg(hits.alias("hits")),
        "comment_id",
        "left",
    )
    probe_recall = F.coalesce("hits", F.lit(0)) / F.col("wanted")
    std_error = F.sqrt(F.try_divide(F.var_pop(probe_recall), F.count("*")))
    lower_bound = probes.select(
        F.avg(probe_recall) - RECALL_MARGIN * std_error
    ).first()[0]
    return 1.0 if lower_bound is None else lower_bound


def _match_within_leaves(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Match within projection tree leaves: equal-sized chunks of rows sorted by a 64-bit random hyperplane hash."""
    match_knn = _make_knn_matcher(count)

    @F.arrow_udf("array<bigint>")
    def compute_tree_paths(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (points.shape[1], 64 * SORTS_PER_ROUND)
        )
        return to_lists(np.packbits(points @ hyperplanes > 0, axis=1).view(np.int64))

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_ids = batch["tree"].to_numpy()
            for tree_id in np.unique(tree_ids):
                tree_rows = np.flatnonzero(tree_ids == tree_id)
                for leaf_rows in np.array_split(
                    tree_rows, math.ceil(len(tree_rows) / LEAF_ROWS)
                ):
                    leaf = pa.table(batch.take(leaf_rows))
                    yield from match_knn(leaf, leaf).to_batches()

    order = ["tree", "path", "comment_id"]
    num_partitions = vectors.count() * SORTS_PER_ROUND // _SORTED_ROWS_PER_TASK + 1
    hashed = vectors.select(
        "*", F.posexplode_outer(compute_tree_paths("embedding")).alias("tree", "path")
    )
    return (
        hashed.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(search_leaves, _MATCH)
    )


def _match_through_neighbours(
    vectors: DataFrame, graph: DataFrame, count: int
) -> DataFrame:
    """Compare each comment's closest forward and reverse neighbours pairwise (the NN-Descent local join)."""
    match_knn = _make_knn_matcher(count)

    def search_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbourhoods = (
                pa.Table.from_struct_array(group.values) for group in batch["circle"]
            )
            for chunk in batched(neighbourhoods, LEAF_ROWS):
                matches = pa.concat_tables(match_knn(group, group) for group in chunk)
                yield from matches.combine_chunks().to_batches()

    forward_edges = graph.select("comment_id", "neighbour_id", "rounded")
    edges = _keep_top_k(
        forward_edges.union(
            graph.select("neighbour_id", "comment_id", "rounded")
        ).distinct(),
        2 * count,
    )
    neighbours = (
        edges.select("comment_id", "neighbour_id")
        .toDF("centre", "comment_id")
        .join(vectors, "comment_id")
    )
    neighbourhoods = neighbours.groupBy("centre").agg(
        F.collect_list(F.struct("comment_id", "embedding")).alias("circle")
    )
    return neighbourhoods.mapInArrow(search_neighbourhoods, _MATCH)
