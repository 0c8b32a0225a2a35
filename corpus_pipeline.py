"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All stages except the last
preserve their input columns, including any extra ones. In every stage, texts are processed without truncation, null
text is treated as empty, null ids sort last, a null source forms its own group, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.mixing import mix
from threadmill.llm.packing import pack, build_sequences
from threadmill.llm.queries import (
    MIN_QUALITY,
    TOKENIZER,
    cycling_weights,
    train_quality_model,
)
from threadmill.llm.secret_scan import redact_secrets
from threadmill.llm.simhash_dedup import drop_near_duplicates
from threadmill.llm.tokenizing import tokenize_into_chunks, resolve_tokenizer_path
from threadmill.session import build_session
from threadmill.sources.scratch import Scratch
from threadmill.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on `docs` and the labels in `sf_dir`, then drop low-quality documents.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    return train_quality_model(docs, sf_dir).keep_good(docs, MIN_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    At most one copy of a duplicate row is kept, and all texts without words are deduplicated to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and `n_chars` is null for null text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (at most 3x) to match source weights that cycle through 1, 2, 3.

    Upsampled copies keep the original document id. Texts without words are dropped.
    """
    return mix(docs, cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a position in a 1,024-token sequence.

    A repeated document is packed once per row. An empty text produces a single-token chunk.
    """
    return pack(
        tokenize_into_chunks(docs, resolve_tokenizer_path(TOKENIZER))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", filter_quality),
    ("SimHash near-dedup", remove_near_duplicates),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared scratch directory."""
    scratch = Scratch(spark, "corpus")
    (_, first_stage), *remaining_stages = STAGES
    docs = scratch.keep(
        first_stage(spark, spark.read.parquet(table_path(sf_dir, "documents")), sf_dir)
    )
    for _, stage in remaining_stages:
        previous_docs = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    args = parser.parse_args()
    build_sequences(run(build_session("corpus pipeline"), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
