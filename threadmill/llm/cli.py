"""A command for each corpus operator. It reads Parquet and writes a new folder; an existing one is an error."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.documents import join_totals
from threadmill.llm.embedding_dedup import near_duplicate_vectors
from threadmill.llm.fingerprints import neighbours, simhash
from threadmill.llm.license_scan import find_licenses
from threadmill.llm.mixing import mix
from threadmill.llm.packing import pack, build_sequences
from threadmill.llm.quality import QualityModel
from threadmill.llm.queries import MIN_QUALITY
from threadmill.llm.secret_scan import find_secrets, redact_secrets
from threadmill.llm.simhash_dedup import drop_near_duplicates
from threadmill.llm.substring_dedup import remove_repeated_words
from threadmill.llm.suffix_dedup import remove_repeated_bytes
from threadmill.llm.tokenizing import tokenize_into_chunks
from threadmill.session import build_session
from threadmill.sources.scratch import Scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Omitted options fall back to the operator's defaults."""
    options = vars(_build_parser().parse_args(argv))
    command, operator, input_path, output_path = (
        options.pop(key) for key in ("command", "operator", "input", "output")
    )
    spark = build_session(f"threadmill {command}")
    result = operator(spark.read.parquet(input_path), **options)
    if isinstance(result, QualityModel):
        result.save(spark, output_path)
    else:
        result.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m threadmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, operator: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--input", required=True, help="a Parquet file or folder"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
        return subparser.add_argument

    add_arg = add_command(
        "train-quality", _train_quality, "learn a quality model from labelled documents"
    )
    add_arg("--labels", required=True, help="Parquet with doc_id and quality")
    add_arg(
        "--max-examples",
        type=int,
        help="the most labelled documents that the network is fitted to",
    )
    add_arg("--seed", type=int)

    add_arg = add_command(
        "filter-quality",
        _filter_quality,
        "keep the documents that a quality model accepts",
    )
    add_arg("--model", required=True, help="the output of train-quality")
    add_arg("--min-score", type=float, help="the least probability of being good")

    add_arg = add_command(
        "fingerprint",
        _fingerprint,
        "give each document a fingerprint and the fingerprints near it",
    )
    add_arg(
        "--radius", type=int, help="the most bits in which neighbours differ, up to 5"
    )

    add_arg = add_command(
        "drop-near-duplicates",
        drop_near_duplicates,
        "keep one document of each group of near copies",
    )
    add_arg("--shingle-words", type=int, help="the words in a shingle")
    add_arg(
        "--max-distance",
        type=int,
        help="the most bits in which linked fingerprints differ",
    )

    add_arg = add_command(
        "group-vectors",
        near_duplicate_vectors,
        "group the embeddings that are near copies",
    )
    add_arg(
        "--min-cosine",
        type=float,
        help="the least cosine of a link; below 0.98 more pairs are missed",
    )
    add_arg("--within", help="the column that linked vectors agree in, or '' for none")

    add_arg = add_command(
        "cut-repeated-words",
        remove_repeated_words,
        "add each text without the runs that came earlier",
    )
    add_arg("--window", type=int, help="the words in a run")

    add_arg = add_command(
        "cut-repeated-bytes",
        remove_repeated_bytes,
        "add each text without earlier documents' strings",
    )
    add_arg("--threshold", type=int, help="the bytes in a string")

    add_command("find-secrets", find_secrets, "add the spans of credentials")
    add_arg = add_command(
        "redact-secrets", redact_secrets, "mask the credentials in each text"
    )
    add_arg("--mask", help="what takes their place")

    add_command(
        "find-licenses", find_licenses, "add the spans and labels of license notices"
    )

    add_arg = add_command(
        "mix",
        _mix,
        "thin out or repeat documents until their sources have given weights",
    )
    add_arg("--weights", required=True, help="Parquet with source and weight")
    add_arg("--share", type=float, help="the size of the mix over that of the input")
    add_arg("--max-epochs", type=int, help="the most times that a document is taken")
    add_arg("--seed", type=int)

    add_arg = add_command(
        "pack", _pack, "tokenize documents and pack them into padded sequences"
    )
    add_arg(
        "--tokenizer", required=True, help="a vocabulary file of the tokenizers library"
    )
    add_arg("--window", type=int, help="the tokens in a sequence")
    add_arg(
        "--end-id", type=int, help="the id that ends a document and pads a sequence"
    )
    return parser


def _train_quality(documents: DataFrame, labels: str, **settings) -> QualityModel:
    return QualityModel.train(
        documents, documents.sparkSession.read.parquet(labels), **settings
    )


def _filter_quality(
    documents: DataFrame, model: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    return QualityModel.load(documents.sparkSession, model).keep_good(
        documents, min_score
    )


def _fingerprint(documents: DataFrame, **settings) -> DataFrame:
    fingerprints_df = Scratch(documents.sparkSession, "fingerprints").keep(
        simhash(documents.select("doc_id", "text"))
    )
    neighbours_df = neighbours(fingerprints_df, **settings).withColumn(
        "neighbours", F.col("neighbours.fingerprint")
    )
    return join_totals(fingerprints_df, neighbours_df, "fingerprint")


def _mix(documents: DataFrame, weights: str, **settings) -> DataFrame:
    return mix(documents, documents.sparkSession.read.parquet(weights), **settings)


def _pack(
    documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    return build_sequences(
        pack(tokenize_into_chunks(documents, tokenizer, window, end_id), window),
        window,
        end_id,
    )
