"""Serve saved model versions in the scoring jobs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from threadmill.models import text_embeddings
from threadmill.models.learners import ScoreRegressor, BinaryClassifier
from threadmill.models.store import ModelVersion
from threadmill.models.training import with_estimate
from threadmill.operators.scoring import Model

_SCORE_KINDS = (BinaryClassifier.kind, ScoreRegressor.kind)
_KINDS_BY_FEATURE = {
    "sentiment": _SCORE_KINDS,
    "toxicity": _SCORE_KINDS,
    "embedding": (text_embeddings.KIND,),
}


def with_trained_models(model: Model, **versions: ModelVersion) -> Model:
    """Return a copy of `model` with `sentiment`, `toxicity` or `embedding` overridden by saved versions."""
    return replace(
        model,
        overrides=(
            *model.overrides,
            *(_make_feature_override(*item) for item in versions.items()),
        ),
    )


def _make_feature_override(
    feature: str, version: ModelVersion
) -> Callable[[DataFrame], DataFrame]:
    if version.kind not in _KINDS_BY_FEATURE.get(feature, ()):
        raise ValueError(
            f"a model of the kind {version.kind!r} can't provide {feature!r}"
        )
    if feature == "embedding":
        return lambda df: text_embeddings.with_learned_embedding(df, version)
    return lambda df: with_estimate(df.drop(feature), version).withColumnRenamed(
        "estimate", feature
    )
