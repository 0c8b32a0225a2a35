"""SimHash fingerprints (Charikar, 2002) and permuted block tables to search them (Manku, Jain and Das Sarma, 2007).

Uses only built-in Spark functions.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.documents import (
    join_totals,
    long_array,
    lower_ascii,
    ngram_text,
    text_or_empty,
    word_ngrams,
    split_words,
)

FINGERPRINT_BITS = 64


def simhash(
    documents: DataFrame,
    ngram_size: int = 2,
    weight: Callable[[Column], Column] = F.octet_length,
) -> DataFrame:
    """Replace the `text` column with its 64-bit SimHash `fingerprint`, deduplicating identical rows.

    A term is an n-gram of `ngram_size` words with ASCII letters lower-cased, or the whole text if it is shorter. Each
    occurrence adds `weight(term)` for the bits set in its XXH64 hash and subtracts it for the others; a fingerprint
    bit is 1 if its sum is positive. The default weight is the term's byte length, which downweights short, common
    words. A text that is null or has no words gets fingerprint 0.

    Weights are aggregated map-side, so only one row per document is shuffled. All other columns become part of the
    grouping key, so pass only those you need.
    """
    if ngram_size < 1:
        raise ValueError(f"a term needs at least one word, not {ngram_size}")
    passthrough_columns = documents.drop("text", "fingerprint").columns
    group_keys = [f"carried{i}" for i in range(len(passthrough_columns))]
    tokenised = documents.select(
        *(
            F.col(f"`{name}`").alias(alias)
            for name, alias in zip(passthrough_columns, group_keys)
        ),
        F.xxhash64(text_or_empty()).alias("text_key"),
        split_words(lower_ascii(text_or_empty())).alias("words"),
    )
    ngrams = word_ngrams(
        F.col("words"),
        ngram_size,
        F.greatest(F.size("words") - ngram_size + 1, F.lit(1)),
    )
    terms = tokenised.withColumn("run", F.explode_outer(ngrams)).withColumn(
        "term", ngram_text(F.col("run"), ngram_size)
    )
    term = F.col("term")
    weighted = terms.withColumns(
        {
            "hash": F.xxhash64(term),
            "weight": F.when(term != "", weight(term)).otherwise(0),
        }
    )

    bit_sums = [
        F.expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ayes{bit}")
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = weighted.groupBy(*group_keys, "text_key").agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    bits_sql = " | ".join(
        f"shiftleft(bigint(ayes{bit} > total - ayes{bit}), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.select(*group_keys, F.expr(bits_sql)).toDF(
        *passthrough_columns, "fingerprint"
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """Return each distinct `fingerprint` with its count (`copies`) and `neighbours` within Hamming distance `radius`.

    Neighbours are sorted `(fingerprint, copies)` structs; null fingerprints are ignored. The bits are split into
    `n_blocks` blocks, and each combination of `n_blocks - radius` blocks is the key of one table. Two fingerprints
    within the radius share a key in at least one table, and only the first such table emits the pair. Large buckets
    are split into tiles of about `tile_size` entries that are compared pairwise in separate tasks, so no pair is
    missed and no task holds a whole bucket.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}, not radius {radius} with {n_blocks} blocks"
        )
    block_masks = [
        bit_mask(
            range(
                FINGERPRINT_BITS * block // n_blocks,
                FINGERPRINT_BITS * (block + 1) // n_blocks,
            )
        )
        for block in range(n_blocks)
    ]
    table_masks = [
        sum(key_masks) for key_masks in combinations(block_masks, n_blocks - radius)
    ]

    fingerprint = F.col("fingerprint")
    distinct = (
        fingerprints.filter(fingerprint.isNotNull())
        .groupBy(fingerprint)
        .agg(F.count("*").alias("copies"))
    )
    entries = distinct.select(
        "*", F.posexplode(long_array(table_masks)).alias("table", "mask")
    )
    entries = entries.select(
        fingerprint,
        "copies",
        "table",
        F.xxhash64("table", fingerprint.bitwiseAND(F.col("mask"))).alias("bucket"),
    )

    def is_first_match(other: Column) -> Column:
        differing_bits = fingerprint.bitwiseXOR(other["fingerprint"])
        same_key = [differing_bits.bitwiseAND(F.lit(mask)) == 0 for mask in table_masks]
        first_table = reduce(
            lambda acc, table: acc.when(same_key[table], table), range(len(same_key)), F
        )
        return F.bit_count(differing_bits).between(1, radius) & (
            first_table == F.col("table")
        )

    probes = _tile_pairs(entries, tile_size).select(
        "table", "others", F.inline("members")
    )
    matches = probes.select(
        fingerprint, F.filter("others", is_first_match).alias("found")
    )
    adjacency = matches.groupBy(fingerprint).agg(
        F.sort_array(F.flatten(F.collect_list("found"))).alias("neighbours")
    )
    return distinct.join(adjacency, "fingerprint", "left").withColumn(
        "neighbours", F.coalesce("neighbours", F.array())
    )


def _tile_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return the tile pairs `(members, others)` to compare for each bucket with more than one entry."""
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    candidates = join_totals(
        entries,
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / tile_size).alias("tiles")
        ),
        "bucket",
    )
    bucket_keys = ["table", "bucket"]
    tiles = candidates.groupBy(
        *bucket_keys, "tiles", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    ).agg(F.collect_list(F.struct("fingerprint", "copies")).alias("members"))
    replicated = tiles.select(
        *bucket_keys,
        "tile",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
        "members",
    )
    left = replicated.toDF(*bucket_keys, "row", "column", "members")
    right = replicated.toDF(*bucket_keys, "column", "row", "others")
    return left.join(right, [*bucket_keys, "row", "column"])
