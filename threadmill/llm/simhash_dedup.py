"""Near-duplicate detection on SimHash fingerprints, using a meet-in-the-middle Hamming ball search."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.components import connected_components
from threadmill.llm.documents import (
    DOCUMENT_KEYS,
    MAX_ID,
    keys,
    long_array,
    select_documents,
)
from threadmill.llm.fingerprints import FINGERPRINT_BITS, bit_mask, distance, simhash
from threadmill.sources.scratch import Scratch


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one `(doc_id, fingerprint, component_id)` row per document, collapsing duplicate rows.

    Shingles are weighted equally. Fingerprints are connected if their Hamming distance is at most `max_distance`.
    `component_id` is the smallest id in the connected component, or null if all its ids are null. Texts without words
    have fingerprint 0 and are matched like any other text.
    """
    doc_id, component_id = (
        F.nullif(F.col(key), F.lit(MAX_ID)) for key in ("doc_key", "first.doc_key")
    )
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.select(
        doc_id.alias("doc_id"), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group in `near_duplicate_groups`, choosing the smallest id and preserving all columns."""
    representatives = _assign_groups(documents, shingle_words, max_distance).filter(
        F.struct(*DOCUMENT_KEYS) == F.col("first")
    )
    return select_documents(
        documents, representatives.select(*DOCUMENT_KEYS, F.lit(1).alias("copies"))
    )


def hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified `(left, right)` edges that give the same connected components as an all-pairs comparison.

    Each distinct fingerprint is exploded into its variants within half the distance, so any two fingerprints within
    `max_distance` share a variant. In each variant's bucket, fingerprints are paired only with the one nearest to the
    variant. If two fingerprints are within range via that variant, both are within range of the nearest one, so
    connectivity is preserved with at most one edge per bucket member. Bucket size is bounded by the size of the
    Hamming ball, regardless of data skew.
    """
    if max_distance < 0:
        raise ValueError(f"a distance can't be negative: {max_distance}")
    fingerprint = F.col("fingerprint")
    even_masks, odd_masks = (
        long_array(half_radius_masks(max_distance, parity)) for parity in (0, 1)
    )
    flips = fingerprints.select(
        fingerprint,
        F.explode(
            F.when(F.bit_count(fingerprint) % 2 == 0, even_masks).otherwise(odd_masks)
        ).alias("flip"),
    )
    variants = flips.select(
        fingerprint.bitwiseXOR(F.col("flip")).alias("variant"), "flip"
    )

    nearest_first = Window.partitionBy("variant").orderBy(F.bit_count("flip"), "flip")
    with_nearest = variants.withColumn(
        "nearest",
        F.first("flip").over(nearest_first.rowsBetween(Window.unboundedPreceding, 0)),
    )
    left, right = (
        F.col("variant").bitwiseXOR(F.col(mask_col)) for mask_col in ("nearest", "flip")
    )
    candidate_pairs = (
        with_nearest.filter("flip != nearest")
        .select(left.alias("left"), right.alias("right"))
        .distinct()
    )
    return candidate_pairs.filter(
        distance(F.col("left"), F.col("right")) <= max_distance
    )


def half_radius_masks(max_distance: int, parity: int) -> list[int]:
    """Return the XOR masks that generate the variants of a fingerprint with even (0) or odd (1) popcount.

    These include every mask of up to `max_distance // 2` bits. To cover an odd distance, one fingerprint of the pair
    must flip an extra bit. Such a pair differs in parity, and most of its differing bits fall in one half of the word,
    so each parity only needs the larger masks in one half. At distance 3 this takes 561 variants instead of 2,081.
    """
    radius = max_distance // 2
    flips = [
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    if max_distance % 2:
        flips += combinations(
            range(parity * FINGERPRINT_BITS // 2, (parity + 1) * FINGERPRINT_BITS // 2),
            radius + 1,
        )
    return [bit_mask(bits) for bits in flips]


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's keys and fingerprint, with the keys of its group's representative in `first`."""
    scratch = Scratch(documents.sparkSession, "simhash")
    fingerprints = scratch.keep(
        simhash(
            documents.select(*keys(), "text"), shingle_words, weight=lambda _: F.lit(1)
        )
    )
    nodes = scratch.keep(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(F.struct(*DOCUMENT_KEYS)).alias("first_id")
        )
    )
    # Repartition explicitly: each fingerprint explodes into hundreds of rows, so input size is a poor guide to parallelism.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edges = hamming_ball_edges(
        nodes.select(F.col("node").alias("fingerprint")).repartition(
            num_partitions, "fingerprint"
        ),
        max_distance,
    )
    components = (
        connected_components(nodes, edges)
        .select("node", "component_id")
        .toDF("fingerprint", "first")
    )
    return fingerprints.join(components, "fingerprint")
