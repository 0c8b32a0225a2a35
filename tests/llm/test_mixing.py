"""Tests for Sainte-Lague allocation, per-source word targets, and source mixing."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_sources
from tests.llm import brute_force
from tests.llm.corpora import assert_passed_through, awkward_rows, documents
from threadmill.llm.mixing import mix, plan_mix, allocate_sainte_lague
from threadmill.llm.queries import cycling_weights

WEIGHTS = {
    "big": 1,
    "medium": 2,
    "small": 3,
    "tiny": 1,
    "blank": 5,
    None: 2,
    "unwanted": 0,
}


def corpus(spark, partitions=3):
    rng = random.Random(0)
    counts = {
        "big": 400,
        "medium": 120,
        "small": 30,
        "tiny": 1,
        "unwanted": 3,
        "unlisted": 3,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(1000 + i, "w " * rng.randrange(1, 1000)) for i in range(len(sources))]
    edge_case_rows = awkward_rows()
    sources += [
        "blank" if not brute_force.words(text) else None for _, text in edge_case_rows
    ]
    return (
        documents(spark, rows + edge_case_rows, partitions, source=sources),
        rows + edge_case_rows,
    )


def weights(spark):
    return spark.createDataFrame(
        [*WEIGHTS.items(), ("absent", 9), ("unlisted", None)],
        "source string, weight int",
    )


def redistribute_targets(sizes, total):
    capped, uncapped = {}, {source for source in sizes if WEIGHTS.get(source)}
    while uncapped:
        words_per_weight = (total - sum(capped.values())) / sum(
            WEIGHTS[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if WEIGHTS[source] * words_per_weight > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: WEIGHTS[source] * words_per_weight for source in uncapped
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return capped


def test_sainte_lague_matches_sequential_allocation(spark):
    rng, rows, expected = random.Random(0), [], {}
    for district in range(60):
        votes = [
            rng.choice([0, 1, 5, 5, 15, 1000, rng.randrange(300)])
            for _ in range(rng.randint(1, 12))
        ]
        seats, seats_won = rng.choice([0, 1, 3, 10, 250]), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            seats_won[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats_won[party] + 1),
                )
            ] += 1
        rows += [(district, party, count, seats) for party, count in enumerate(votes)]
        expected |= {(district, party): count for party, count in enumerate(seats_won)}
    parties_df = spark.createDataFrame(
        rows, "district int, party int, votes long, seats long"
    )
    actual = allocate_sainte_lague(
        parties_df, ["district"], "party", "votes", "seats"
    ).collect()
    assert {(row.district, row.party): row.won for row in actual} == expected


@pytest.mark.parametrize("share", [1.0, 10.0])
def test_plan_meets_capped_source_targets(spark, share):
    docs_df, rows = corpus(spark)
    plan_df = plan_mix(docs_df, weights(spark), share)
    assert not any(
        node in plan_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Cartesian")
    )
    actual = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text in set(rows)
    )
    sizes = Counter()
    sampled = Counter()
    epochs = defaultdict(list)
    for row in actual:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        epochs[row.source, row.shard] += [row.taken / row.size] if row.size else []
    targets = redistribute_targets(sizes, share * sizes.total())
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets.get(row.source, 0)),
        )
        assert 0 <= row.taken <= 3 * row.size and sampled[row.source] == pytest.approx(
            row.target, rel=0.002
        )
    assert ("big", 2) in epochs
    for shard_epochs in filter(None, epochs.values()):
        assert (
            max(shard_epochs) - min(shard_epochs) <= 1
            and sum(not count.is_integer() for count in shard_epochs) <= 1
        )


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark):
    docs_df, rows = corpus(spark)
    plan_rows = plan_mix(docs_df, weights(spark)).filter("size > 0").collect()
    copies, carry = Counter(), Counter()
    for row in sorted(plan_rows, key=lambda row: (-row.size, row.shard)):
        carry[row.source] += Fraction(row.taken, row.size)
        num_copies = int(carry[row.source] + Fraction(1, 2))
        carry[row.source] -= num_copies
        copies[row.doc_id] += num_copies
    mixed = mix(corpus(spark, partitions=7)[0], weights(spark)).collect()
    assert Counter(row.doc_id for row in mixed) == copies
    assert_passed_through(mixed, [row[:2] for row in mixed if row[:2] in rows])
    assert (
        Counter(
            row.doc_id
            for row in mix(docs_df, weights(spark), seed=1).select("doc_id").collect()
        )
        != copies
    )


@pytest.mark.parametrize(
    "others", ["b", "bc"], ids=["thinned to 0.6", "thinned to 0.3"]
)
def test_skewed_source_with_long_documents_meets_target(spark, others):
    skewed_df = spark.range(30).selectExpr(
        "id", "'a' AS source", "150000 + 3000 * id AS words"
    )
    others_df = spark.range(100, 4700).selectExpr(
        "id", f"substr('{others}', id % {len(others)} + 1, 1)", "1000"
    )
    docs_df = skewed_df.union(others_df).selectExpr(
        "id AS doc_id", "source", "words", "repeat('w ', words) AS text"
    )
    source_stats = (
        docs_df.groupBy("source")
        .agg(F.sum("words"), F.max("words"))
        .orderBy("source")
        .collect()
    )
    words_per_weight = sum(size for _, size, _ in source_stats) / sum(
        range(len(source_stats) + 1)
    )

    sampled = dict(
        mix_sources(spark, docs_df, "").groupBy("source").sum("words").collect()
    )
    for weight, (source, _, max_words) in enumerate(source_stats, 1):
        assert sampled.get(source, 0) == pytest.approx(
            weight * words_per_weight, abs=max_words / 2 + 256
        )


def test_cycling_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "a", "src10", "src2", "￮", "😀", None]
    actual = cycling_weights(
        documents(spark, [(0, "")] * len(sources), source=sources)
    ).collect()
    assert dict(actual) == {
        "B": 1,
        "a": 2,
        "src10": 3,
        "src2": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_plan_allocates_zero_words_for_empty_or_blank_input(spark, rows):
    actual = plan_mix(
        documents(spark, rows, source=["big"] * len(rows)), weights(spark)
    ).collect()
    assert [(row.target, row.taken) for row in actual] == [(0, 0)] * len(rows)
