"""Linear bag-of-words models. No word or language in the training data is pruned."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import text_digest
from threadmill.models.convergence import check_convergence
from threadmill.operators.evaluation import compute_auc_and_brier
from threadmill.sources.scratch import cached

# Number of hashed word features in the regression models, which bounds model size.
NUM_FEATURES = 1 << 17
MAX_ITERATIONS = 100
# Every task returns a full gradient on each iteration, so smaller partitions aren't worth the overhead.
EXAMPLES_PER_TASK = 4000


class Learner(ABC):
    """Base class for algorithms that learn to predict `target` from `words`."""

    # The name under which this learner's models are stored.
    kind: ClassVar[str]

    @abstractmethod
    def fit(self, examples: DataFrame, path: str) -> dict[str, Any]:
        """Train on `examples`, which may be empty, save the model to `path`, and return training metadata."""

    @abstractmethod
    def with_estimate(self, df: DataFrame, path: str) -> DataFrame:
        """Add an `estimate` column with predictions from the model saved at `path`."""

    @abstractmethod
    def quality(self, held_out: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics comparing `estimate` with `target`."""


@dataclass(frozen=True)
class _Regression(Learner):
    """Base class for regression on hashed word features. Predicts 0.5 if the training set is empty.

    `penalty` is divided by the number of examples, so regularization weakens as the training set grows.
    """

    penalty: float
    max_passes: int = MAX_ITERATIONS

    def fit(self, examples: DataFrame, path: str) -> dict[str, Any]:
        num_examples = examples.count()
        if not num_examples:
            PipelineModel(
                [SQLTransformer(statement="SELECT *, 0.5D AS estimate FROM __THIS__")]
            ).save(path)
            return {}
        hasher = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        )
        labelled = examples.withColumn("label", F.col("target").cast("double"))
        labelled = hasher.transform(
            labelled.coalesce(math.ceil(num_examples / EXAMPLES_PER_TASK))
        )
        model = self._estimator(labelled, num_examples).fit(labelled)
        PipelineModel([hasher, model]).save(path)
        return check_convergence(
            f"the {self.kind} model", model.summary.totalIterations, self.max_passes
        )

    def with_estimate(self, df: DataFrame, path: str) -> DataFrame:
        predictions = PipelineModel.load(path).transform(df)
        estimate = (
            F.col("estimate") if "estimate" in predictions.columns else self._estimate()
        )
        return predictions.select(*df.columns, estimate.alias("estimate"))

    @abstractmethod
    def _estimator(self, examples: DataFrame, num_examples: int) -> Estimator:
        """Build the estimator for a training set of `num_examples` rows with `features` and `label` columns."""

    @abstractmethod
    def _estimate(self) -> Column:
        """Return the expression that derives `estimate` from the fitted model's output columns."""


@dataclass(frozen=True)
class BinaryClassifier(_Regression):
    """Logistic regression that predicts the probability of a positive binary label."""

    kind = "verdict"
    penalty: float = 3.0

    def quality(self, held_out: DataFrame) -> DataFrame:
        return compute_auc_and_brier(held_out, [], "estimate", "target")

    def _estimator(self, examples: DataFrame, num_examples: int) -> Estimator:
        return LogisticRegression(
            family="binomial",
            regParam=self.penalty / num_examples,
            standardization=False,
            maxIter=self.max_passes,
            tol=1e-4,
        )

    def _estimate(self) -> Column:
        return vector_to_array(F.col("probability"))[1]


@dataclass(frozen=True)
class ScoreRegressor(_Regression):
    """Ridge regression for a score from 0 to 1."""

    kind = "score"
    penalty: float = 10.0

    def quality(self, held_out: DataFrame) -> DataFrame:
        return held_out.select(
            F.count("*").alias("labelled_count"),
            F.avg((F.col("estimate") - F.col("target")) ** 2).alias(
                "mean_squared_error"
            ),
            F.var_pop("target").alias("target_variance"),
        )

    def _estimator(self, examples: DataFrame, num_examples: int) -> Estimator:
        # MLlib divides the penalty by the label standard deviation, so multiply by it to compensate.
        penalty = self.penalty * examples.select(F.stddev_pop("label")).first()[0]
        return LinearRegression(
            regParam=penalty / num_examples,
            standardization=False,
            solver="l-bfgs",
            maxIter=self.max_passes,
            tol=1e-4,
        )

    def _estimate(self) -> Column:
        return F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))


@dataclass(frozen=True)
class LanguageClassifier(Learner):
    """Naive Bayes classifier for language codes. Trains in a single pass and is robust to some label noise.

    Declared codes are free text, so the model is stored as a table with one row per language and word, and is applied
    with a join. It predicts the most likely language among those whose vocabulary contains any of the text's words,
    falling back to the most frequent language.
    """

    kind = "language"
    smoothing: float = 0.01

    def fit(self, examples: DataFrame, path: str) -> dict[str, Any]:
        # The empty string is never a word, so append it to each example as a sentinel to count examples per language.
        occurrences = examples.select(
            "target", F.explode(F.array_append("words", ""))
        ).toDF("code", "word")
        with cached(occurrences.groupBy("code", "word").count()) as counts:
            class_counts = counts.filter("word = ''").select("code", "count")
            word_counts = counts.filter("word != ''")
            vocab_size = word_counts.select("word").distinct().count()
            unseen_log_prob = _fixed_point_log(
                self.smoothing / (F.sum("count") + self.smoothing * vocab_size)
            ).alias("unseen")
            priors = class_counts.select(
                "code", _fixed_point_log("count").alias("prior")
            )
            language_stats = (
                word_counts.groupBy("code").agg(unseen_log_prob).join(priors, "code")
            )
            word_weights = word_counts.select(
                "code",
                "word",
                _fixed_point_log(1 + F.col("count") / self.smoothing).alias("evidence"),
            )
            word_weights.join(language_stats, "code").write.parquet(f"{path}/words")
            class_counts.write.parquet(f"{path}/languages")
            return {"languages": class_counts.count()}

    def with_estimate(self, df: DataFrame, path: str) -> DataFrame:
        model, class_counts = (
            df.sparkSession.read.parquet(f"{path}/{subdir}")
            for subdir in ("words", "languages")
        )
        most_frequent_code = class_counts.select(
            F.min_by("code", F.struct(-F.col("count"), "code"))
        ).scalar()
        keyed = df.withColumn("_bag", text_digest(F.array_join("words", " ")))
        distinct_texts = keyed.select("_bag", "words").distinct()
        occurrences = distinct_texts.select(
            "_bag",
            F.size("words").alias("length"),
            F.explode_outer("words").alias("word"),
        )
        joint_log_likelihood = (
            F.max("prior")
            + F.max(F.col("length") * F.col("unseen"))
            + F.sum("evidence")
        )
        scores = (
            occurrences.join(model, "word")
            .groupBy("_bag", "code")
            .agg((-joint_log_likelihood).alias("surprise"))
        )
        predictions = scores.groupBy("_bag").agg(
            F.min_by("code", F.struct("surprise", "code")).alias("_code")
        )
        return keyed.join(predictions, "_bag", "left").select(
            *df.columns, F.coalesce("_code", most_frequent_code).alias("estimate")
        )

    def quality(self, held_out: DataFrame) -> DataFrame:
        is_correct = (F.col("estimate") == F.col("target")).cast("int")
        return held_out.select(
            F.count("*").alias("labelled_count"), F.avg(is_correct).alias("accuracy")
        )


def _fixed_point_log(value: Column | str) -> Column:
    """Return the natural log scaled by 1e6 as an integer. Integer sums are order-independent, so equal texts tie exactly."""
    return F.round(F.log(value) * 1e6).cast("bigint")


LEARNERS = {
    learner.kind: learner
    for learner in (BinaryClassifier(), ScoreRegressor(), LanguageClassifier())
}
