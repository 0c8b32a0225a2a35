"""Tests for tokenization, packing plans, and sequence packing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import awkward_rows, documents
from threadmill.llm.packing import pack, build_sequences
from threadmill.llm.packing_plan import (
    best_fit,
    enumerate_exact_fits,
    plan_recipes,
    solve_repeats,
)
from threadmill.llm.tokenizing import (
    ID_TYPE,
    WordEncoder,
    tokenize_into_chunks,
    resolve_tokenizer_path,
)


def expected_pieces(rows, tokenizer_name, window):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for start in range(0, len(ids), window):
            chunks[
                doc_id,
                start,
                len(ids[start:][:window]),
                len(ids),
                ids[start:][:window].tobytes(),
            ] += 1
    return chunks


def test_word_encoder_matches_reference_tokenizer():
    parts = [
        *"   \n\t\r'.,!1sA",
        " ",
        "　",
        " ",
        "\x85",
        "\x1c",
        "\x00",
        "é",
        "漢",
        "😀",
        "ll",
        "word",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randrange(30)))
        for _ in range(4000)
    ]
    tokenizer_json = Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:3000], texts[2000:], texts[:10], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_enumerates_all_exact_fits_of_up_to_three_chunks():
    expected = [
        [6, 0, 0],
        [5, 1, 0],
        [4, 2, 0],
        [4, 1, 1],
        [3, 3, 0],
        [3, 2, 1],
        [2, 2, 2],
    ]
    assert sorted(enumerate_exact_fits(6).tolist(), reverse=True) == expected


@pytest.mark.parametrize("seed", range(5))
def test_solve_repeats_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0, rng.integers(1000, size=48) * (rng.random(48) < 0.2 * (seed + 1))
    )
    strategies = enumerate_exact_fits(48)
    matrix = np.array(
        [np.bincount(strategy, minlength=49) for strategy in strategies]
    ).T[1:]
    repeats = solve_repeats(strategies, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


@pytest.mark.parametrize(
    "capacity, most", [(1, 9), (7, 1), (32, 2), (32, 5), (64, 10**10)]
)
def test_recipes_cover_all_chunks_within_capacity(capacity, most):
    histogram = np.append(0, np.random.default_rng(0).integers(most, size=capacity))
    packed_counts = np.zeros_like(histogram)
    for recipe in plan_recipes(histogram):
        assert 0 < sum(recipe.sizes) <= capacity and recipe.repeats > 0
        np.add.at(packed_counts, list(recipe.sizes), recipe.repeats)
    assert (packed_counts == histogram).all()


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([51, 26, 23, 40, 33, 27], minlength=101) * 600
    sequence_counts = [
        sum(recipe.repeats for recipe in planner(histogram))
        for planner in (plan_recipes, best_fit)
    ]
    assert sequence_counts[0] == 1200 < sequence_counts[1]


@pytest.mark.parametrize(
    "name, window", [("byte_bpe_50k.json", 1024), ("word_bpe_49k.json", 50)]
)
def test_packs_each_token_once_into_contiguous_sequences(spark, name, window):
    rows = awkward_rows()
    packed_df = pack(
        tokenize_into_chunks(
            documents(spark, rows), resolve_tokenizer_path(name), window
        ),
        window,
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert Counter(row[:5] for row in chunks) == expected_pieces(rows, name, window)
    sequences = defaultdict(bytes)
    for row in chunks:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * window
    )
    padded = {
        sequence_id: ids.ljust(4 * window, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in build_sequences(packed_df, window).collect()
    } == padded


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "IF(id % 2 = 0, 10, id % 59 + 1) AS length"
    chunks_df = spark.range(3000).selectExpr(
        "id", length_expr, "'x' AS size", "map(1, 2) AS lane", "'old' AS offset"
    )
    first, second = (
        sorted(pack(chunks_df.repartition(partitions), 64).collect())
        for partitions in (1, 5)
    )
    assert first == second and len(first) == 3000
    lengths_by_sequence = defaultdict(list)
    expected = Counter()
    for row in first:
        lengths_by_sequence[row.sequence_id].append(row.length)
    for recipe in plan_recipes(
        np.bincount([row.length for row in first], minlength=65)
    ):
        expected[tuple(sorted(recipe.sizes))] += recipe.repeats
    assert (
        Counter(tuple(sorted(sizes)) for sizes in lengths_by_sequence.values())
        == expected
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        build_sequences(
            pack(
                tokenize_into_chunks(
                    documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
                )
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (None,), (8,), (9,)], "length long"), 8)
