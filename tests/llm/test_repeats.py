"""Tests for word-level and byte-level substring deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    awkward_rows,
    documents,
    generate_text,
)
from threadmill.llm.passages import ShardedCorpus, ShardConfig
from threadmill.llm.substring_dedup import level_lengths, remove_repeated_words
from threadmill.llm.suffix_dedup import remove_repeated_bytes

# Splits even a small corpus into many shards and key ranges.
SMALL_SHARD_CONFIG = ShardConfig(shard_bytes=3000, keys_per_range=2000)


def rows_of_few_words():
    """Generate random texts from a tiny vocabulary to produce overlapping repeats of varying lengths."""
    rng = random.Random(1)
    return [
        (doc_id, " ".join(rng.choices(["a", "bb", "é"], k=rng.randrange(90))))
        for doc_id in range(60)
    ]


@pytest.fixture
def rounds(monkeypatch):
    """Record the number of positions remaining in the corpus after each exchange."""
    position_counts = []
    original_exchange = ShardedCorpus.exchange

    def spy_exchange(corpus, *args):
        original_exchange(corpus, *args)
        position_counts.append(corpus.positions)

    monkeypatch.setattr(ShardedCorpus, "exchange", spy_exchange)
    return position_counts


@pytest.mark.parametrize(
    "rows, window, sizing",
    [
        (awkward_rows, 20, SMALL_SHARD_CONFIG),
        (awkward_rows, 1, ShardConfig()),
        (rows_of_few_words, 7, ShardConfig(500, 100)),
        (list, 20, ShardConfig()),
    ],
)
def test_removes_only_words_in_previously_seen_windows(spark, rows, window, sizing):
    rows = rows()
    actual = remove_repeated_words(
        documents(spark, rows, kept_text=["old"] * len(rows)), window, sizing
    ).collect()
    assert_passed_through(actual, rows)
    sequences = [(row.doc_id, tuple(brute_force.words(row.text))) for row in actual]
    for row, (_, words), flags in zip(
        actual, sequences, brute_force.flag_repeated_units(sequences, window, True)
    ):
        assert row.removed_spans == brute_force.flags_to_spans(flags)
        assert row.kept_text == " ".join(
            word for word, is_duplicate in zip(words, flags) if not is_duplicate
        )


@pytest.mark.parametrize(
    "rows, threshold, sizing",
    [
        (awkward_rows, 50, SMALL_SHARD_CONFIG),
        (rows_of_few_words, 8, ShardConfig()),
        (rows_of_few_words, 19, ShardConfig(500, 300)),
        (list, 50, ShardConfig()),
    ],
)
def test_removes_only_byte_spans_seen_in_earlier_documents(
    spark, rows, threshold, sizing
):
    rows = rows()
    docs_df = documents(spark, rows, removed_spans=["old"] * len(rows))
    actual = remove_repeated_bytes(docs_df, threshold, sizing).collect()
    assert_passed_through(actual, rows)
    sequences = [(row.doc_id, (row.text or "").encode()) for row in actual]
    for row, (_, data), flags in zip(
        actual, sequences, brute_force.flag_repeated_units(sequences, threshold, False)
    ):
        assert row.removed_spans == brute_force.flags_to_spans(flags)
        assert row.kept_bytes == bytes(
            byte for byte, is_duplicate in zip(data, flags) if not is_duplicate
        )


def test_level_lengths_double_up_to_half_the_window():
    assert [level_lengths(window) for window in (1, 7, 20, 50)] == [
        [1],
        [4],
        [5, 10],
        [4, 7, 13, 25],
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_search_stops_early_without_duplicates(spark, rounds, remove):
    rows = [(0, None), *((doc_id, generate_text(doc_id, 50)) for doc_id in range(1, 5))]
    assert all(
        row.removed_spans == []
        for row in remove(documents(spark, rows), sizing=ShardConfig(1)).collect()
    )
    assert rounds == [0]


def test_ranks_match_lexicographic_suffix_order(spark, monkeypatch):
    rows = rows_of_few_words()
    ranks_by_round = []
    original_exchange = ShardedCorpus.exchange

    def extract_ranks(passages):
        lengths = np.diff(passages.bounds)
        positions = np.repeat(
            passages.origins - passages.bounds[:-1], lengths
        ) + np.arange(lengths.sum())
        columns = [
            np.repeat(passages.doc_keys[passages.documents], lengths),
            positions,
            passages.values.astype(int),
        ]
        return pa.record_batch(columns, ["doc_id", "position", "rank"])

    def spy_exchange(corpus, *args):
        original_exchange(corpus, *args)
        ranks_by_round.append(
            corpus.rows(
                extract_ranks, "doc_id long, position long, rank long"
            ).collect()
        )

    monkeypatch.setattr(ShardedCorpus, "exchange", spy_exchange)
    remove_repeated_bytes(documents(spark, rows), 19, ShardConfig(500, 300))
    by_rank = sorted(
        {
            (rank, rows[doc_id][1].encode()[pos : pos + 16])
            for doc_id, pos, rank in ranks_by_round[-2]
        }
    )
    ranks, prefixes = zip(*by_rank)
    assert (
        len(by_rank) > 100
        and len(set(ranks)) == len(ranks)
        and list(prefixes) == sorted(set(prefixes))
    )
