"""Text embeddings trained on the comments with latent semantic analysis (LSA).

Each text is an L2-normalized row of IDF weights in the document-term matrix A. The model is the top
right singular vectors of A, so words that co-occur in comments get similar vectors. They are
computed by randomized subspace iteration (Halko, Martinsson and Tropp, 2011): each iteration
multiplies a tall-skinny basis by A'A, with every task computing its partition's partial product.
Words are hashed into a fixed number of buckets, so none are dropped, and only matrices of
`num_buckets x size` are ever collected or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.embedding import EMBEDDING_SIZE
from threadmill.functions.text import words
from threadmill.functions.vectors import (
    sparse_product,
    to_lists,
    to_matrix,
    normalize_rows,
    word_occurrences,
)
from threadmill.models.store import ModelStore, ModelVersion
from threadmill.sources.scratch import materialize

KIND = "embedding"

NUM_HASH_BUCKETS = 1 << 16
POWER_ITERATIONS = 3
# Extra basis columns beyond the embedding size, so that the top components converge in few iterations.
OVERSAMPLING = 16
# Partial products are split into this many blocks and summed in parallel, first in groups of `_REDUCE_FAN_IN` tasks.
_NUM_SUM_BLOCKS = 64
_REDUCE_FAN_IN = 128


def train_embeddings(
    texts: DataFrame,
    store: ModelStore,
    size: int = EMBEDDING_SIZE,
    num_buckets: int = NUM_HASH_BUCKETS,
) -> ModelVersion:
    """Train word vectors on the `text` of all rows and save them as a new version.

    The quality metric is `retained`: the mean fraction of a text's squared word weights that the
    embedding preserves. A random projection would preserve `size / vocabulary`, where `vocabulary`
    is the number of non-empty hash buckets.
    """
    spark = texts.sparkSession
    docs = materialize(texts.select(_hash_words(num_buckets).alias("words")))

    doc_frequencies = (
        docs.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .toArrow()
        .sort_by("word")
    )
    vocabulary = doc_frequencies["word"].combine_chunks()
    idf = np.log1p(docs.count() / doc_frequencies["count"].to_numpy())

    components = np.zeros((len(vocabulary), size))
    if len(vocabulary):
        top_components = _compute_top_components(docs, vocabulary, idf, size)
        components[:, : top_components.shape[1]] = top_components

    path = store.new_path()
    word_vectors = to_lists((components * idf[:, None]).astype(np.float32))
    spark.createDataFrame(
        pa.table({"word": vocabulary, "vector": word_vectors})
    ).write.parquet(path)

    dimensions = {"size": size, "slots": num_buckets, "vocabulary": len(vocabulary)}
    return store.publish(
        KIND,
        path,
        dimensions
        | {"retained": _explained_variance_ratio(docs, vocabulary, idf, components)},
    )


def with_learned_embedding(rows: DataFrame, version: ModelVersion) -> DataFrame:
    """Add the `embedding` of the `text` column: a unit vector, or all zeros if no word is in the vocabulary."""
    spark = rows.sparkSession
    model = spark.read.parquet(version.path).toArrow()
    vectors = to_matrix(model["vector"]).reshape(len(model), version.quality["size"])
    broadcast_model = spark.sparkContext.broadcast(
        (model["word"].combine_chunks(), vectors.astype(np.float32))
    )

    @F.arrow_udf("array<float>")
    def embed(docs: pa.Array) -> pa.Array:
        vocabulary, word_vectors = broadcast_model.value
        doc_indices, word_indices = word_occurrences(docs, vocabulary)
        return to_lists(
            normalize_rows(
                sparse_product(doc_indices, word_indices, word_vectors, len(docs))
            ).astype(np.float32)
        )

    return rows.withColumn("embedding", embed(_hash_words(version.quality["slots"])))


def _hash_words(num_buckets: int) -> Column:
    return F.array_distinct(
        F.transform(
            words("text"), lambda word: F.pmod(F.hash(word), F.lit(num_buckets))
        )
    )


def _compute_top_components(
    docs: DataFrame, vocabulary: pa.Array, idf: np.ndarray, size: int
) -> np.ndarray:
    subspace = np.random.default_rng(0).standard_normal(
        (len(vocabulary), size + OVERSAMPLING)
    )
    for _ in range(POWER_ITERATIONS):
        subspace = _multiply_gram_matrix(
            docs, vocabulary, idf, np.linalg.qr(subspace).Q
        )
    return np.linalg.svd(subspace, full_matrices=False).U[:, :size]


def _explained_variance_ratio(
    docs: DataFrame, vocabulary: pa.Array, idf: np.ndarray, components: np.ndarray
) -> float:
    num_docs = docs.filter(F.size("words") > 0).count()
    if not (num_docs and len(vocabulary)):
        return 0.0
    return (
        float(
            np.sum(
                components * _multiply_gram_matrix(docs, vocabulary, idf, components)
            )
        )
        / num_docs
    )


def _multiply_gram_matrix(
    docs: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix A'A by `basis` in a single pass over the documents."""
    broadcast_inputs = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, basis)
    )

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary, local_idf, local_basis = broadcast_inputs.value
        weighted_basis = (local_basis * local_idf[:, None]).astype(np.float32)
        total = np.zeros(local_basis.shape)
        for batch in batches:
            doc_indices, word_indices = word_occurrences(
                batch["words"], local_vocabulary
            )
            squared_norms = np.bincount(
                doc_indices, local_idf[word_indices] ** 2, len(batch)
            )
            projected = sparse_product(
                doc_indices, word_indices, weighted_basis, len(batch)
            )
            projected /= np.where(squared_norms > 0, squared_norms, 1)[:, None]
            total += sparse_product(
                word_indices, doc_indices, projected, len(local_vocabulary)
            )
        blocks = np.array_split(
            (total * local_idf[:, None]).ravel(), min(_NUM_SUM_BLOCKS, total.size)
        )
        yield pa.record_batch(
            {"piece": np.arange(len(blocks)), "share": pa.array(blocks)}
        )

    partial_products = docs.mapInArrow(
        compute_partial_product, "piece bigint, share array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("share")))).alias(
        "share"
    )
    reduce_groups = partial_products.withColumn(
        "branch", F.floor(F.spark_partition_id() / _REDUCE_FAN_IN)
    ).groupBy("piece", "branch")
    totals = (
        reduce_groups.agg(vector_sum)
        .groupBy("piece")
        .agg(vector_sum)
        .toArrow()
        .sort_by("piece")
    )
    broadcast_inputs.unpersist()
    return totals["share"].combine_chunks().flatten().to_numpy().reshape(basis.shape)
