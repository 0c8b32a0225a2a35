"""Word vectors from random indexing (Kanerva, Kristofersson and Holst, 2000), pooled into document features.

Each token has a fixed, sparse index vector derived from its hash. Its word vector is the sum of its neighbours' index
vectors across the corpus, so tokens with similar contexts get similar vectors. Tokens are hashed into a fixed number
of rows (the hashing trick), so no token is out of vocabulary and the table size is independent of the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    byte_strings,
    hash_pair,
    hash_strings,
    chunk_slices,
    run_starts,
    text_bytes,
)
from threadmill.llm.documents import text_or_empty

ROWS = 1 << 15
VECTOR_DIM = 64

# The mean and standard deviation of the word vectors, plus four scalar features for length and repetition.
POOLED_DIM = 2 * VECTOR_DIM + 4
# Give each full vector the weight of one scalar feature, or the vectors dominate on small training sets.
POOLED_WEIGHTS = np.float32([VECTOR_DIM**-0.5] * 2 * VECTOR_DIM + [1] * 4)

_NONZEROS = 4
_CHUNK_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 13
_NUM_BLOCKS = 256
_REDUCE_FAN_IN = 256

_BLANK, _LETTER, _MARK, _LINE_END = range(4)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[ord("\n")] = _LINE_END


@dataclass(frozen=True)
class WordVectors:
    """A `ROWS` by `VECTOR_DIM` embedding table of unit vectors. Unused rows are zero."""

    table: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame) -> "WordVectors":
        """Fit the vectors by summing every token's context. Integer sums make the result independent of partitioning."""
        partial_sums = documents.select(text_or_empty().alias("text")).mapInArrow(
            _sum_contexts, "block long, sums binary"
        )
        partial_sums = partial_sums.withColumn(
            "branch", F.floor(F.spark_partition_id() / _REDUCE_FAN_IN)
        )
        branch_sums = partial_sums.groupBy("block", "branch").applyInArrow(
            _merge_block_sums, "block long, sums binary"
        )
        block_totals = branch_sums.groupBy("block").applyInArrow(
            _merge_block_sums, "block long, sums binary"
        )

        sums = np.zeros((_NUM_BLOCKS, ROWS * VECTOR_DIM // _NUM_BLOCKS))
        for row in block_totals.collect():
            sums[row["block"]] = np.frombuffer(row["sums"], np.int64)
        sums = sums.reshape(ROWS, VECTOR_DIM)
        return cls(
            (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
                np.float32
            )
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all tokens of each text into `POOLED_DIM` features. A text without tokens gets a zero vector."""
        pooled = [
            self._pool(texts[row_slice])
            for row_slice in chunk_slices(texts, _CHUNK_BYTES)
        ]
        return np.vstack([np.empty((0, POOLED_DIM)), *pooled]).astype(np.float32)

    def _pool(self, texts: pa.Array) -> np.ndarray:
        hashes, text_indices = tokens(texts)
        token_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        moments = np.zeros((2, len(texts), VECTOR_DIM))
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        rows = (hashes % ROWS).astype(np.intp)
        for text_index, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
            for start in range(text_start, text_end, _TOKEN_BATCH_SIZE):
                vectors = self.table.take(
                    rows[start : min(start + _TOKEN_BATCH_SIZE, text_end)], axis=0
                )
                moments[:, text_index] += vectors.sum(axis=0), np.einsum(
                    "ij,ij->j", vectors, vectors
                )
        mean, mean_square = moments / token_counts[:, None]

        # Index vectors are nearly orthogonal, so their mean has a large norm only if a few tokens dominate the text.
        index_sums = np.zeros(len(texts) * VECTOR_DIM)
        for dims, signs in generate_index_vectors(hashes):
            index_sums += np.bincount(
                text_indices * VECTOR_DIM + dims, signs, len(index_sums)
            )
        concentration = (
            np.linalg.norm(index_sums.reshape(-1, VECTOR_DIM), axis=1) / token_counts
        )
        _, first_indices = np.unique(
            hash_pair(text_indices.astype(np.uint64), hashes), return_index=True
        )
        type_token_ratio = (
            np.bincount(text_indices[first_indices], minlength=len(texts))
            / token_counts
        )
        adjacent_repeat_ratio = (
            np.bincount(
                text_indices[~run_starts(text_indices, hashes)], minlength=len(texts)
            )
            / token_counts
        )
        stddev = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.column_stack(
            [
                mean,
                stddev,
                np.log(token_counts),
                concentration,
                type_token_ratio,
                adjacent_repeat_ratio,
            ]
        )


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and text index. A token is a run of alphanumerics, of punctuation or of newlines."""
    data, text_offsets = text_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.append(run_starts(byte_classes), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    token_counts = np.diff(np.searchsorted(boundaries[:-1][is_token], text_offsets))
    return hash_strings(byte_strings(data, boundaries).filter(is_token)), np.repeat(
        np.arange(len(texts)), token_counts
    )


def generate_index_vectors(
    hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimensions and signs of the non-zero entries in the tokens' index vectors, using one hash byte each."""
    for hash_bytes in (
        hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[-_NONZEROS:]
    ):
        yield hash_bytes % VECTOR_DIM, (hash_bytes >> 7).astype(np.int64) * 2 - 1


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(ROWS * VECTOR_DIM, np.int64)
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
            hashes, text_indices = tokens(batch["text"][row_slice])
            row_offsets = (hashes % ROWS).astype(np.intp) * VECTOR_DIM
            is_same_text = text_indices[1:] == text_indices[:-1]
            for dims, signs in generate_index_vectors(hashes):
                # Rotate the index vector by one dimension to distinguish right context from left context.
                np.add.at(sums, row_offsets[1:] + dims[:-1], signs[:-1] * is_same_text)
                np.add.at(
                    sums,
                    row_offsets[:-1] + (dims[1:] + 1) % VECTOR_DIM,
                    signs[1:] * is_same_text,
                )
    blocks = sums.reshape(_NUM_BLOCKS, -1)
    nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
    packed = byte_strings(
        blocks[nonzero_block_ids], np.arange(len(nonzero_block_ids) + 1)
    )
    yield pa.record_batch(
        {"block": nonzero_block_ids, "sums": packed.cast(pa.binary())}
    )


def _merge_block_sums(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["sums"])
    return pa.table({"block": parts["block"][:1], "sums": [total.tobytes()]})
