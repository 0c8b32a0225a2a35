"""Tests for the quality classifier and its word vectors and neural network."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_passed_through,
    awkward_rows,
    documents,
    generate_text,
)
from threadmill.llm.network import Network
from threadmill.llm.quality import QualityModel
from threadmill.llm.word_vectors import ROWS, WordVectors, tokens


def make_sample_text(seed):
    """Return clean text for even seeds, and text corrupted in one of three ways for odd seeds."""
    words = generate_text(seed, 40 + seed % 50).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:4] for _ in range(20)),
    ]
    return corrupted[seed % 3] if seed % 2 else " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000, 1300)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [
        (None, 1),
        (1000, 1),
        (1002, None),
        (7777, 0),
        (50, 1),
    ]
    return QualityModel.train(
        documents(spark, rows + awkward_rows()),
        make_labels_df(spark, labels),
        250,
        steps=300,
    )


def test_classifies_unseen_texts(spark, model):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(2000, 2100)]
    assert_passed_through(
        model.keep_good(documents(spark, rows), 0.3).collect(), rows[::2]
    )


def test_scores_every_row_using_only_its_text(spark, model):
    rows = awkward_rows()
    actual = model.score(documents(spark, rows, score=["old"] * len(rows))).collect()
    assert_passed_through(actual, rows)
    for row in actual:
        expected = model.network.probabilities(
            model.words.pool(pa.array([row.text or ""]))
        )[0]
        assert 0 <= row.score <= 1 and row.score == pytest.approx(expected)


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs_df = documents(spark, awkward_rows())
    assert (
        QualityModel.load(spark, str(tmp_path / "model")).score(docs_df).collect()
        == model.score(docs_df).collect()
    )


def test_pooling_does_not_truncate_long_text(model):
    text = generate_text(0, 30_000)
    original, extended = model.words.pool(pa.array([text, f"{text} |"]))
    assert (original[:64] != extended[:64]).any()


def test_words_with_same_context_share_a_vector_regardless_of_partitioning(spark):
    rows = [
        (0, f"{generate_text(seed, 1)} {word} {generate_text(-seed, 1)}")
        for seed in range(30)
        for word in ("cat", "dog")
    ]
    rows += [
        (0, f"{generate_text(seed, 1)} tax {generate_text(-seed, 1)}")
        for seed in range(30, 60)
    ]
    vectors, repartitioned_vectors = (
        WordVectors.learn(documents(spark, rows, partitions)).table
        for partitions in (1, 5)
    )
    cat, dog, tax = vectors[tokens(pa.array(["cat dog tax"]))[0] % ROWS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ tax) < 0.5
    assert (vectors == repartitioned_vectors).all()


@pytest.mark.parametrize(
    "rows, labels, expected",
    [([], [], 0.5), ([(1, "a"), (2, None)], [(1, 1), (2, 1)], 0.75)],
)
def test_empty_or_single_class_training_data_falls_back_to_prior(
    spark, rows, labels, expected
):
    prior_model = QualityModel.train(
        documents(spark, rows), make_labels_df(spark, labels)
    )
    assert prior_model.score(
        documents(spark, [(3, "any text")])
    ).first().score == pytest.approx(expected)
    assert prior_model.score(documents(spark, [])).collect() == []


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = Network.fit(inputs[:2000], targets[:2000], units=16, steps=800, seed=0)
    assert (
        np.mean((network.probabilities(inputs[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 1))
    targets = (rng.random(len(inputs)) < 1 / (1 + np.exp(-2 * inputs[:, 0]))).astype(
        float
    )
    baseline = Network.fit(inputs, targets, units=8, steps=1500, seed=0)
    overconfident = replace(
        baseline,
        output_weights=4 * baseline.output_weights,
        output_bias=4 * baseline.output_bias,
    )
    assert overconfident.calibrated(inputs, targets).temperature == pytest.approx(
        4, rel=0.1
    )
