"""Tests for SimHash fingerprints, block-table neighbour search, and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_passed_through,
    awkward_rows,
    documents,
    edited,
    generate_text,
)
from threadmill.llm.components import components
from threadmill.llm.fingerprints import (
    as_hex,
    bit_mask,
    hamming_similarity,
    neighbours,
    simhash,
)
from threadmill.llm.simhash_dedup import (
    hamming_ball_edges,
    drop_near_duplicates,
    half_radius_masks,
    near_duplicate_groups,
)


def clustered_fingerprints():
    """Generate sparse clusters covering a range of Hamming distances, plus a dense one that skews its buckets."""
    rng = random.Random(0)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(25))]
    distances = (0, 0, 2, 3, 3, 4, 5)
    sparse_clusters = [
        centre ^ bit_mask(rng.sample(range(64), flips))
        for centre in centres
        for flips in distances
    ]
    return sparse_clusters + [
        centres[2] ^ bit_mask(rng.sample(range(55, 64), 4)) for _ in range(60)
    ]


def test_weighted_simhash_matches_brute_force(spark):
    rows = awkward_rows()
    actual = simhash(
        documents(spark, rows).withColumn("fingerprint", F.lit("old"))
    ).collect()
    expected = Counter(
        (doc_id, brute_force.simhash(text, 2, len)) for doc_id, text in set(rows)
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in actual) == expected
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    assert {row.fingerprint for row in actual if row.doc_id in (10, 11, 12)} == {0}


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text("base", 600)
    texts = [
        text,
        text,
        edited(text, 0, 10),
        edited(text, 0, 250),
        generate_text("other", 600),
    ]
    fingerprints_df = simhash(
        documents(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    base = F.lit(
        bit_mask(
            bit for bit in range(64) if brute_force.simhash(text, 2, len) >> bit & 1
        )
    )
    similarities = dict(
        fingerprints_df.select(
            "doc_id", hamming_similarity(F.col("fingerprint"), base)
        ).collect()
    )
    assert 1 == similarities[1] >= similarities[2] > similarities[3] > similarities[4]
    assert spark.range(-1, 2, 2).select(as_hex(F.col("id"))).collect() == [
        ("f" * 16,),
        ("0" * 15 + "1",),
    ]


@pytest.mark.parametrize(
    "radius, blocks, tile_size", [(3, 6, 1024), (4, 5, 7), (0, 1, 7)]
)
def test_block_tables_find_every_neighbour_once(spark, radius, blocks, tile_size):
    counts = Counter(clustered_fingerprints())
    df = spark.createDataFrame(
        [(value,) for value in [*counts.elements(), None]], "fingerprint long"
    )
    actual = neighbours(df, radius, blocks, tile_size).collect()
    assert {row.fingerprint: (row.copies, row.neighbours) for row in actual} == {
        fingerprint: (
            count,
            sorted(
                item
                for item in counts.items()
                if 0 < brute_force.hamming_distance(fingerprint, item[0]) <= radius
            ),
        )
        for fingerprint, count in counts.items()
    }


def test_simhash_and_neighbour_search_avoid_python_udfs_and_cartesian_joins(spark):
    plan = (
        neighbours(simhash(documents(spark, [(1, "a")])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def test_half_radius_masks_cover_all_differences_up_to_three_bits():
    masks = [set(half_radius_masks(3, parity)) for parity in (0, 1)]
    for distance in (1, 2, 3):
        for bits in combinations(range(64), distance):
            submasks = (
                bit_mask(subset)
                for size in range(distance + 1)
                for subset in combinations(bits, size)
            )
            assert any(
                subset in masks[0] and subset ^ bit_mask(bits) in masks[distance % 2]
                for subset in submasks
            )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_ball_edges_are_within_distance_and_match_brute_force_components(
    spark, distance
):
    values = sorted(set(clustered_fingerprints()))
    edges = hamming_ball_edges(
        spark.createDataFrame([(value,) for value in values], "fingerprint long"),
        distance,
    ).collect()
    assert all(0 < brute_force.hamming_distance(*edge) <= distance for edge in edges)
    all_pairs = brute_force.pairs_within_distance(values, distance)
    assert brute_force.components(values, edges) == brute_force.components(
        values, all_pairs
    )


def test_connected_components_handle_chains_stars_self_loops_and_nulls(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(-7, leaf) for leaf in range(100, 160)]
        + [(90, 91), (91, 90)]
    )
    actual = components(
        spark.createDataFrame([*edges, (70, 70), (71, None)], "left long, right long")
    ).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other, other_label in actual if other_label == label}
        for node, label in actual
    } == expected


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = awkward_rows()
    fingerprints = {row: brute_force.simhash(row[1], 3, lambda _: 1) for row in rows}
    groups = brute_force.components(
        fingerprints.values(),
        brute_force.pairs_within_distance(fingerprints.values(), 3),
    )
    component_ids = {
        value: min(
            (row[0] for row in fingerprints if fingerprints[row] in group),
            key=brute_force.order_of,
        )
        for value, group in groups.items()
    }
    assert max(map(len, groups.values())) > 3

    actual = near_duplicate_groups(documents(spark, rows)).collect()
    expected = Counter(
        (doc_id, value, component_ids[value])
        for (doc_id, _), value in fingerprints.items()
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )

    deduped = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        groups[fingerprints[row.doc_id, row.text]] for row in deduped
    ) == Counter(set(groups.values()))
    assert_passed_through(
        deduped,
        [
            (component_ids[fingerprints[row.doc_id, row.text]], row.text)
            for row in deduped
        ],
    )


def test_empty_input_returns_no_fingerprints_or_groups(spark):
    empty_df = documents(spark, [])
    assert (
        neighbours(simhash(empty_df)).collect()
        == near_duplicate_groups(empty_df).collect()
        == []
    )
