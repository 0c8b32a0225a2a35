"""Fixed-size text embeddings computed from UTF-8 byte weights."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_SIZE = 64

# Byte b has weight (b mod 13) / 13. The epsilon is added to the norm to avoid division by zero.
BYTE_MODULUS = 13
NORM_EPSILON = 1e-6


def byte_embedding(text: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Embed the full text by adding the weight of the UTF-8 byte at offset i to element i mod `size`.

    The vector is L2-normalized. Null input returns null, so pass null to skip a row. Wrapping the
    call in `when` does not skip it, because Spark evaluates Python UDFs on every row regardless.
    """
    if size < 1:
        raise ValueError(f"an embedding needs at least one element, not {size}")

    # Nested so that it is pickled by value and executors don't need this package installed.
    @F.arrow_udf("array<float>")
    def embed_batch(texts: pa.Array) -> pa.Array:
        # Pad each text to a multiple of `size` with zero bytes (weight 0) so the batch forms one matrix.
        non_null_texts = texts.drop_null().cast(pa.large_binary())
        lengths = pc.binary_length(non_null_texts).to_numpy()
        row_counts = lengths // size + 1
        padding = pc.binary_repeat(
            pa.scalar(b"\0", non_null_texts.type), row_counts * size - lengths
        )
        padded = pc.binary_join_element_wise(
            non_null_texts, padding, pa.scalar(b"", non_null_texts.type)
        )
        byte_matrix = np.frombuffer(
            padded.buffers()[2], np.uint8, row_counts.sum() * size
        ).reshape(-1, size)

        sums = np.add.reduceat(
            byte_matrix % BYTE_MODULUS,
            np.cumsum(row_counts) - row_counts,
            dtype=np.uint32,
        ).astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", sums, sums)) + BYTE_MODULUS * NORM_EPSILON
        values = (sums / norms[:, None]).astype(np.float32).ravel()

        end_offsets = np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False)) * size
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), values, mask=texts.is_null()
        )

    return embed_batch(text)
