"""Run each operator with production settings on a directory of tables, returning one summary row per item."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.documents import text_or_empty, split_words
from threadmill.llm.embedding_dedup import near_duplicate_vectors
from threadmill.llm.fingerprints import as_hex
from threadmill.llm.license_scan import BASE_PHRASES, find_licenses, license_words
from threadmill.llm.mixing import plan_mix
from threadmill.llm.packing import pack
from threadmill.llm.quality import QualityModel
from threadmill.llm.secret_scan import BASE_RULES, find_secrets
from threadmill.llm.simhash_dedup import near_duplicate_groups
from threadmill.llm.substring_dedup import remove_repeated_words
from threadmill.llm.suffix_dedup import remove_repeated_bytes
from threadmill.llm.tokenizing import tokenize_into_chunks, resolve_tokenizer_path
from threadmill.sources.tables import table_path

MIN_QUALITY = 0.3
TOKENIZER = "byte_bpe_50k.json"


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per base rule, a hash of those spans, and the spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words removed as previously seen 20-grams, and a hash of the rest."""
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        _count(split_words(text_or_empty())).alias("n_words"),
        _removed_length().alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count, bytes in 50-byte substrings of earlier documents, and a hash of the rest."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _removed_length().alias("n_removed"),
        _count(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's token id checksum and its position in a 1,024-token sequence."""
    chunks = tokenize_into_chunks(
        _read_texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, all matched license labels, and the highest similarity."""
    base_matches = F.filter(
        "licenses",
        lambda match: match["label"].isin([phrase.label for phrase in BASE_PHRASES]),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    # Count words before the scan so that the text column can be pruned from its shuffle.
    documents = _read_texts(spark, data_dir).withColumn(
        "n_words", _count(license_words())
    )
    return find_licenses(documents).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.similarity"), F.lit(0.0)).alias("score"),
    )


def embedding_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches (cosine threshold 0.98), group, and whether it is the representative."""
    return near_duplicate_vectors(_read_table(spark, data_dir, "embeddings"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted class, and whether its label was held out from training."""
    documents = _read_texts(spark, data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = train_quality_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document under `cycling_weights`, with source size and target."""
    documents = _read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(documents, cycling_weights(documents))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def simhash_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and the first document in its group (Hamming radius 3)."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a model on the labels in `data_dir`, holding out a fifth for evaluation."""
    return QualityModel.train(
        documents,
        _read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def cycling_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2 and 3 round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        documents.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _removed_length() -> Column:
    return F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
