"""A document quality classifier, trained on labelled documents using only their text."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.arrays import byte_strings, text_bytes
from threadmill.llm.documents import text_or_empty
from threadmill.llm.network import Network
from threadmill.llm.word_vectors import POOLED_WEIGHTS, POOLED_DIM, WordVectors

# Every n-th example is held out from training and used for temperature calibration.
_CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network that classifies documents from their pooled vectors."""

    words: WordVectors
    network: Network

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        units: int = 64,
        steps: int = 3000,
        seed: int = 0,
    ) -> "QualityModel":
        """Train word vectors on all documents and the network on a seeded sample of up to `max_examples` labelled ones.

        `labels` has `doc_id` and `quality` (0 or 1). Labels with a null or no matching document are ignored, and
        multiple labels for an id are averaged. Each id yields one example, even if it has duplicate rows. If all
        examples have the same label, every text gets the same score; with no examples, that score is 0.5.
        """
        word_vectors = WordVectors.learn(documents)
        inputs, targets = _sample_training_examples(
            documents, labels, word_vectors, max_examples, seed
        )
        is_held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_DIVISOR == 0
        network = Network.fit(
            inputs[~is_held_out],
            targets[~is_held_out],
            units,
            steps,
            seed,
            POOLED_WEIGHTS,
        )
        return cls(
            word_vectors, network.calibrated(inputs[is_held_out], targets[is_held_out])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        arrays = dict(np.load(io.BytesIO(spark.read.parquet(path).first()["arrays"])))
        word_vectors = WordVectors(arrays.pop("word_vectors"))
        temperature = float(arrays.pop("temperature"))
        return cls(word_vectors, Network(**arrays, temperature=temperature))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so that later crawls can be scored consistently."""
        buffer = io.BytesIO()
        np.savez(buffer, word_vectors=self.words.table, **vars(self.network))
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(
            path
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of label 1. Rows are scored independently, null text as empty."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(self.words.pool(texts)))

        return documents.withColumn("score", predict_quality(text_or_empty()))

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least `min_score`, leaving their columns unchanged."""
        scored = self.score(documents.select("text", F.struct("*").alias("document")))
        return scored.filter(F.col("score") >= min_score).select("document.*")


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    word_vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pooled vectors and targets for a sample of labelled documents, in an order determined by id and seed."""

    @F.arrow_udf("binary")
    def pool_vectors(texts: pa.Array) -> pa.Array:
        return byte_strings(word_vectors.pool(texts), np.arange(len(texts) + 1)).cast(
            pa.binary()
        )

    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .dropna()
    )
    matched = targets.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_targets = (
        matched.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_targets), "doc_id"
    )
    examples = sampled_docs.withColumn("inputs", pool_vectors(text_or_empty())).groupBy(
        "draw", "target"
    )
    sample = examples.agg(F.min("inputs").alias("inputs")).toArrow().sort_by("draw")
    inputs, _ = text_bytes(sample["inputs"].combine_chunks())
    return inputs.view(np.float32).reshape(-1, POOLED_DIM), sample["target"].to_numpy()
