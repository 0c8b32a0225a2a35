"""Tests for trained models: test-set quality, model versioning, and degenerate training data."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.builders import table
from tests.compare import sorted_rows, run_sql, sorted_values
from threadmill.models import training
from threadmill.models.convergence import ConvergenceWarning
from threadmill.models.learners import (
    LanguageClassifier,
    ScoreRegressor,
    BinaryClassifier,
)
from threadmill.models.serving import with_trained_models
from threadmill.models.store import ModelStore, ModelVersion
from threadmill.models.text_embeddings import train_embeddings, with_learned_embedding
from threadmill.operators.scoring import Model
from threadmill.plans import models, models_sql, streams
from threadmill.plans.shared_sql import SCORES, VALID_TASKS


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "model"))


def validate_model_output(output, targets_sql, data_dir):
    """Assert that roles and targets match the reference SQL and that identical texts get identical predictions.

    Return the output joined with its texts as three pandas DataFrames: all rows, the train split and the test split.
    """
    output = output.toDF("comment_id", "role", "target", "estimate").toArrow()
    expected = run_sql(targets_sql, data_dir)
    assert sorted_rows(output, "comment_id", "role", "target") == sorted_rows(
        expected, "comment_id", "role", "target"
    )
    predictions = output.to_pandas().merge(
        expected.select(["comment_id", "text"]).to_pandas()
    )
    assert predictions["estimate"].notna().all()
    assert (
        predictions.groupby(predictions["text"].fillna(""))["estimate"].nunique() == 1
    ).all()
    return (
        predictions,
        predictions[predictions["role"] == "train"],
        predictions[predictions["role"] == "test"],
    )


@pytest.mark.parametrize(
    ("query", "targets_sql"),
    [
        pytest.param(
            models.train_toxicity_classifier, models_sql.TOXIC_TARGETS, id="toxicity"
        ),
        pytest.param(
            models.train_sentiment_classifier,
            models_sql.POSITIVE_TARGETS,
            id="sentiment",
        ),
    ],
)
def test_classifiers_meet_auc_threshold_on_test_set(
    spark, data_dir, query, targets_sql
):
    predictions, _, test = validate_model_output(
        query(spark, data_dir), targets_sql, data_dir
    )
    assert predictions["estimate"].between(0, 1).all()
    assert brute_force.auc(test["estimate"], test["target"]) >= 0.82


def test_language_detector_meets_accuracy_threshold_on_test_set(spark, data_dir):
    predictions, train, test = validate_model_output(
        models.train_language_detector(spark, data_dir),
        models_sql.LANGUAGE_TARGETS,
        data_dir,
    )
    assert set(predictions["estimate"]) <= set(train["target"])
    assert (test["estimate"] == test["target"]).mean() >= 0.88


def test_distilled_model_outperforms_mean_baseline(spark, data_dir):
    predictions, train, test = validate_model_output(
        models.distill_toxicity_model(spark, data_dir),
        models_sql.TEACHER_TARGETS,
        data_dir,
    )
    assert predictions["estimate"].between(0, 1).all()
    baseline_mse = ((train["target"].mean() - test["target"]) ** 2).mean()
    assert ((test["estimate"] - test["target"]) ** 2).mean() <= 0.8 * baseline_mse


def test_streaming_classifier_agrees_with_lexicon_scores(spark, data_dir):
    model_scores = (
        streams.stream_score_with_classifier(spark, data_dir).toArrow().to_pandas()
    )
    lexicon_scores = run_sql(
        f"SELECT msg_partition, msg_offset, {SCORES} FROM {VALID_TASKS}", data_dir
    ).to_pandas()
    joined = model_scores.merge(
        lexicon_scores,
        "outer",
        on=["msg_partition", "msg_offset"],
        suffixes=("", "_listed"),
        validate="1:1",
    )
    assert (joined["sentiment"] == joined["sentiment_listed"]).all()
    assert joined["toxicity"].between(0, 1).all() and joined["toxicity"].nunique() > 3
    assert brute_force.auc(joined["toxicity"], joined["toxicity_listed"] > 0) >= 0.85


def test_serving_rejects_model_trained_for_another_feature():
    with pytest.raises(ValueError, match="'language' can't provide 'toxicity'"):
        with_trained_models(
            Model(), toxicity=ModelVersion(1, "language", "nowhere", {})
        )


def make_labelled_df(spark, target_type, rows):
    return table(spark, f"comment_id bigint, text string, target {target_type}", rows)


def make_training_examples(df):
    return training.build_labelled_examples(
        df, df.select("comment_id", "target").dropna()
    )


def test_versions_remain_loadable_and_test_labels_do_not_leak(spark, store):
    learner = BinaryClassifier()
    for toxic_word in ("boo", "yay"):
        # Labels in the test split are inverted relative to the training split.
        rows = [
            (key, word, (word == toxic_word) != (key % 5 == 0))
            for key, word in enumerate(["boo", "yay"] * 30)
        ]
        training.train(
            learner,
            make_training_examples(make_labelled_df(spark, "boolean", rows)),
            store,
        )

    input_df = table(spark, "text string", [("BOO!",)])
    first_score, latest_score = (
        training.with_estimate(input_df, store.version(number)).first()["estimate"]
        for number in (1, None)
    )
    assert first_score > 0.7 and latest_score < 0.3
    assert store.version().number == 2
    assert store.version().quality.items() >= {"labelled_count": 12, "auc": 0.0}.items()
    with pytest.raises(LookupError):
        store.version(3)


@pytest.mark.parametrize(
    ("learner", "target_type", "only_target", "estimate"),
    [
        (BinaryClassifier(), "boolean", None, 0.5),
        (BinaryClassifier(), "boolean", False, 0.0),
        (BinaryClassifier(), "boolean", True, 1.0),
        (ScoreRegressor(), "double", 0.25, 0.25),
        (LanguageClassifier(), "string", None, None),
        (LanguageClassifier(), "string", "en", "en"),
    ],
)
def test_zero_or_one_example_yields_constant_model(
    spark, store, learner, target_type, only_target, estimate
):
    df = make_labelled_df(
        spark, target_type, [(1, None, only_target), (2, "unseen words", None)]
    )
    version = training.train(learner, make_training_examples(df), store)
    assert (
        sorted_values(training.with_estimate(df, version), "estimate") == [estimate] * 2
    )


def test_language_classifier_learns_all_declared_languages(spark, store):
    df = make_labelled_df(
        spark,
        "string",
        [(key, f"common own{key % 251}", f"l{key % 251}") for key in range(1004)],
    )
    version = training.train(LanguageClassifier(), make_training_examples(df), store)
    assert version.quality.items() >= {"languages": 251, "accuracy": 1.0}.items()


def make_large_vocabulary_rows():
    """Build rows in which each of 140,000 words occurs twice, once per class label."""
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 7000))
        for start in range(0, 140_000, 7000)
    ]
    return [(5 * key + 1, text, key < len(texts)) for key, text in enumerate(texts * 2)]


def test_rare_words_affect_predictions_with_large_vocabulary(spark, store):
    rare_text = " ".join(f"rare{i}" for i in range(9))
    df = make_labelled_df(
        spark, "boolean", [*make_large_vocabulary_rows(), (2, rare_text, True)]
    )
    version = training.train(BinaryClassifier(), make_training_examples(df), store)
    predictions = dict(
        sorted_rows(
            training.with_estimate(
                table(spark, "text string", [(rare_text,), ("",)]), version
            )
        )
    )
    assert predictions[rare_text] > predictions[""] and version.quality["converged"]


def test_rare_word_in_unlabelled_comment_gets_embedding(spark, store):
    df = make_labelled_df(
        spark, "boolean", [*make_large_vocabulary_rows(), (5, "rare", None)]
    )
    embedded_df = with_learned_embedding(
        df.where("comment_id = 5"), train_embeddings(df, store, size=2)
    )
    assert np.linalg.norm(embedded_df.first()["embedding"]) == pytest.approx(1)


def test_training_warns_when_not_converged(spark, store):
    df = make_labelled_df(
        spark,
        "boolean",
        [(key, f"a{key % 7} b{key % 3}", key % 7 < 2) for key in range(60)],
    )
    with pytest.warns(ConvergenceWarning):
        assert not training.train(
            BinaryClassifier(max_passes=1), make_training_examples(df), store
        ).quality["converged"]


def test_learned_embeddings_are_similar_within_a_topic(spark, store):
    rng = random.Random(9)
    topics = [[f"{topic}{i}" for i in range(20)] for topic in "abcd"]
    corpus = [(key, " ".join(rng.sample(topics[key % 4], 6))) for key in range(400)]
    version = train_embeddings(
        table(spark, "comment_id bigint, text string", corpus), store, size=4
    )
    assert (
        version.quality["retained"]
        > 4 * version.quality["size"] / version.quality["vocabulary"]
    )

    texts = ["a1 a2", "A3, a4!", "b1 b2", "unknown", None]
    embeddings = dict(
        sorted_rows(
            with_learned_embedding(
                table(spark, "text string", [(text,) for text in texts]), version
            )
        )
    )
    assert np.dot(embeddings["a1 a2"], embeddings["A3, a4!"]) > 0.95
    assert abs(np.dot(embeddings["a1 a2"], embeddings["b1 b2"])) < 0.1
    assert embeddings["unknown"] == embeddings[None] == [0.0] * 4


def test_empty_vocabulary_yields_zero_embeddings(spark, store):
    blank_df = table(spark, "comment_id bigint, text string", [(1, None), (5, "?!")])
    embedded_df = with_learned_embedding(
        blank_df, train_embeddings(blank_df, store, size=2)
    )
    assert sorted_values(embedded_df, "embedding") == [[0.0, 0.0]] * 2


def test_nearest_embedding_has_same_language(spark, data_dir):
    embeddings = models.train_text_embeddings(spark, data_dir).toArrow().to_pandas()
    assert sorted(embeddings["comment_id"]) == sorted_values(
        run_sql("SELECT id FROM source_comments", data_dir), "id"
    )
    examples = embeddings.merge(
        run_sql(models_sql.LANGUAGE_TARGETS, data_dir).to_pandas()
    ).drop_duplicates("text")
    examples = examples[
        (examples["role"] == "test") & examples["embedding"].map(np.any)
    ].head(3000)
    languages = examples["target"].to_numpy()
    assert (
        np.mean(
            languages[
                brute_force.cosine_similarities(np.stack(examples["embedding"])).argmax(
                    1
                )
            ]
            == languages
        )
        >= 0.85
    )
