"""Column expressions for documents, and helpers for joining results back to document rows."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns that identify a document in intermediate tables.
DOCUMENT_KEYS = ["doc_key", "text_key"]

MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def keys() -> list[Column]:
    """Return non-null expressions for `DOCUMENT_KEYS`. `doc_key` defines the document order."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def join_on_document_keys(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which must be unique on `DOCUMENT_KEYS`. Duplicate texts don't share a join key."""
    result_columns = results.drop(*DOCUMENT_KEYS).columns
    keyed = documents.drop(*result_columns).select(
        *keys(), F.struct("*").alias("document")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    return keyed.join(results.hint("shuffle_hash"), DOCUMENT_KEYS, "left").select(
        "document.*", *result_columns
    )


def select_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the documents matching `selection` on `DOCUMENT_KEYS`, each repeated `selection.copies` times."""
    keyed = documents.select(*keys(), F.struct("*").alias("document"))
    numbered = keyed.withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy(*DOCUMENT_KEYS).orderBy(*DOCUMENT_KEYS)),
    )
    joined = numbered.filter("repeat = 1").join(selection.hint("merge"), DOCUMENT_KEYS)
    return joined.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def join_totals(df: DataFrame, totals: DataFrame, group_key: str) -> DataFrame:
    """Join rows to their aggregates on an integer `group_key`, allowing adaptive execution to split skewed groups.

    AQE only splits a skewed join whose shuffles aren't shared with other operators. Joining on the key's bitwise
    complement prevents the join from inheriting the aggregate's partitioning or propagating it downstream.
    """
    df, totals = (
        side.withColumn("complement", F.bitwise_not(group_key)) for side in (df, totals)
    )
    return df.join(totals.drop(group_key), "complement").drop("complement")


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenise text into an array of words matching `pattern`."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_ngrams(words: Column, n: int, count: Column) -> Column:
    """Return the first `count` word n-grams as structs of `word0`, `word1` and so on, null-padded past the end."""
    return F.arrays_zip(
        *(F.slice(words, i + 1, count).alias(f"word{i}") for i in range(n))
    )


def ngram_text(ngram: Column, n: int) -> Column:
    """Join the first `n` words of a `word_ngrams` struct with spaces."""
    return F.concat_ws(" ", *(ngram[f"word{i}"] for i in range(n)))


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` literal that is sent to the JVM as a single value, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is referenced inside a lambda."""
    return F.transform(F.array(value), func)[0]


def map_span_gaps(
    spans: Column, total_length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(1-based position, length)` to the gaps before, between and after sorted, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(total_length))
    return F.zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
