"""Mix sources to target weights by apportioning equal-sized blocks with the Sainte-Laguë method.

Uses only built-in Spark functions. Unpartitioned windows process a few rows per source, never document rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.documents import (
    DOCUMENT_KEYS,
    MAX_ID,
    keys,
    select_documents,
    exclusive_running_sum,
    text_or_empty,
    split_words,
)
from threadmill.sources.scratch import Scratch

# Sources are split into shards of about `_SHARD_WORDS` words. Shards grow if the corpus would exceed `_MAX_SHARDS`.
_SHARD_WORDS = 1 << 16
_MAX_SHARDS = 1 << 16

# Blocks shrink until the smallest target has this many, keeping every source within 0.2% or one word of its target.
_MIN_BLOCKS = 512


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words to sample per document, as `(doc_id, source, size, source_size, target, shard, taken)`.

    The word budget is `share` of the corpus, divided among sources by `weights`, a table of `source` and `weight`.
    Each `target` is capped at `max_epochs` times its source's size, and the excess is redistributed to the other
    sources. The budget is split into blocks of at most `block_words` words, allocated by highest quotient first to
    sources and then to each source's shards. A shard fills its quota by cycling through its documents in a seeded
    order, so repeat counts within a shard differ by at most one, and at most one document is partially sampled.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts are not sampled.
    Rows with the same id and text are deduplicated, keeping the minimum source. Other columns are dropped.
    """
    doc_id = F.nullif(F.col("doc_key"), F.lit(MAX_ID)).alias("doc_id")
    plan = _build_plan(documents, weights, share, max_epochs, block_words, seed)
    return plan.select(
        doc_id, "source", "size", "source_size", "target", "shard", "taken"
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `plan_mix`, unchanged and repeated as many times as they are sampled.

    Partial documents are rounded up or down, and the remainder is carried over to the source's other shards. Each
    source therefore meets its planned word count to within half of its longest partially sampled document, regardless
    of its number of shards.
    """
    plan = _build_plan(documents, weights, share, max_epochs, block_words, seed).filter(
        "taken > 0"
    )
    return select_documents(
        documents, plan.select(*DOCUMENT_KEYS, _copy_count().alias("copies"))
    )


def allocate_sainte_lague(
    parties: DataFrame,
    group_keys: Sequence[str],
    party_col: str,
    votes_col: str,
    seats_col: str,
) -> DataFrame:
    """Add `won`, each party's seat count, awarding a group's seats one by one to the highest `votes / (2 * won + 1)`.

    Ties go to the party that sorts first. With n parties, the last winning quotient corresponds to a seat total within
    n / 2 of the actual one. This bound fixes all but a few seats per party, so only the remaining quotients are
    ranked, regardless of the number of seats.
    """
    window = Window.partitionBy(*group_keys)
    vote_share = F.coalesce(
        F.try_divide(votes_col, F.sum(votes_col).over(window)), F.lit(0)
    )
    margin = F.count("*").over(window) / 2
    min_seats = F.greatest(F.floor(vote_share * (F.col(seats_col) - margin)), F.lit(0))
    bounded = parties.withColumns(
        {"sure": min_seats, "most": F.ceil(vote_share * (F.col(seats_col) + margin))}
    )
    bounded = bounded.withColumn("open", F.col(seats_col) - F.sum("sure").over(window))

    candidates = bounded.withColumn("held", F.explode(F.sequence("sure", "most")))
    quotient = F.col(votes_col) / (2 * F.col("held") + 1)
    rank = F.row_number().over(window.orderBy(quotient.desc(), party_col, "held"))
    candidates = candidates.withColumn("wins", (rank <= F.col("open")) & (quotient > 0))
    return candidates.groupBy(*parties.columns).agg(
        (F.min("sure") + F.count_if("wins")).alias("won")
    )


def _build_plan(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    if share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "the share can't be negative, and epochs and blocks can't be empty"
        )
    scratch = Scratch(documents.sparkSession, "mix")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    doc_sizes = documents.select(
        *keys(),
        source_key,
        F.size(split_words(text_or_empty())).cast("long").alias("size")
    )
    doc_sizes = scratch.keep(
        doc_sizes.groupBy(*DOCUMENT_KEYS, "size").agg(F.min("origin").alias("origin"))
    )

    source_weights = weights.groupBy(source_key).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = scratch.keep(
        _source_quotas(_with_targets(sources, share, max_epochs), block_words)
    )

    hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), *DOCUMENT_KEYS)).join(
        sources.select("origin", "shards"), "origin"
    )
    # Use one struct column as the shard key, or Spark could reuse the source partitioning and run a source in one task.
    sharded = hashed.withColumn(
        "home", F.struct("origin", F.pmod("draw", "shards").alias("shard"))
    ).drop("origin")
    shards = (
        sharded.groupBy("home")
        .agg(F.sum("size").alias("shard_size"))
        .select("*", "home.*")
    )
    quotas = allocate_sainte_lague(
        shards.join(sources.drop("shards"), "origin"),
        ["origin"],
        "shard",
        "shard_size",
        "blocks",
    )

    size = F.col("size")
    shard_size = F.col("shard_size")
    start = exclusive_running_sum(
        size, Window.partitionBy("home").orderBy("draw", *DOCUMENT_KEYS)
    )
    plan = sharded.withColumn("start", start).join(quotas, "home")
    plan = plan.withColumn(
        "quota", F.least(F.col("won") * F.col("block"), max_epochs * shard_size)
    )
    partial_epoch_words = F.least(
        F.greatest(F.col("quota") % shard_size - F.col("start"), F.lit(0)), size
    )
    sampled_words = F.when(
        size > 0, F.expr("quota div shard_size") * size + partial_epoch_words
    ).otherwise(0)
    return plan.withColumns({"source": F.col("origin.source"), "taken": sampled_words})


def _copy_count() -> Column:
    """Return each planned document's copy count, using cumulative rounding of fractional copies within a source.

    A fraction is rounded up if it increments the rounded running sum, which keeps every prefix sum within half a copy.
    With documents ordered longest first, the total error in words is at most half the size of the first one.
    """
    remainder = F.try_mod("taken", "size")
    # Decimal addition is exact, so each row's exclusive sum equals the inclusive sum rounded for the previous row.
    fraction = F.try_divide(remainder, "size").cast("decimal(16, 15)")
    # Only a source's partial documents (at most one per shard) share a partition. The rest are salted to avoid skew.
    window = Window.partitionBy(
        "origin", F.when(remainder == 0, F.col("draw"))
    ).orderBy(F.desc("size"), "shard")
    prefix_sum = exclusive_running_sum(fraction, window)
    return (
        F.expr("taken div size") + F.round(prefix_sum + fraction) - F.round(prefix_sum)
    ).cast("int")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling. Sources reach their caps in order of cap / weight, so no iteration is needed.

    For each source, assume that only the preceding sources are capped and compute the level (words per unit weight)
    for the rest. An incorrect assumption underestimates the level, so the maximum is the correct one.
    """
    weight = F.col("weight")
    cap = F.col("cap")
    global_window = Window.partitionBy()
    has_weight = weight > 0
    sources = sources.withColumns(
        {
            "weight": F.when(has_weight, weight).otherwise(0.0),
            "cap": F.when(has_weight, max_epochs * F.col("source_size")).otherwise(0),
            "corpus_size": F.sum("source_size").over(global_window),
        }
    )
    cap_order_window = global_window.orderBy(F.try_divide(cap, weight), "origin")
    remaining_words = share * F.col("corpus_size") - exclusive_running_sum(
        cap, cap_order_window
    )
    remaining_weight = F.sum(weight).over(
        global_window.orderBy(F.try_divide(cap, weight).desc(), F.desc("origin"))
    )
    with_levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return with_levels.select(
        "origin", "source_size", "corpus_size", target.alias("target")
    )


def _source_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the block size in words (`block`) and each source's number of `blocks` and `shards`."""
    target = F.col("target")
    global_window = Window.partitionBy()
    min_target = F.min(F.when(target > 0, target)).over(global_window)
    block_size = F.least(
        F.greatest(F.floor(min_target / _MIN_BLOCKS), F.lit(1)), F.lit(block_words)
    )
    total_blocks = F.round(
        F.sum(target.cast("decimal(28, 6)")).over(global_window) / F.col("block")
    ).cast("long")
    with_blocks = targets.withColumn("block", block_size).withColumn(
        "seats", total_blocks
    )
    shard_words = F.greatest(F.col("corpus_size") / _MAX_SHARDS, F.lit(_SHARD_WORDS))
    n_shards = F.floor(F.col("source_size") / shard_words) + 1
    quotas = allocate_sainte_lague(with_blocks, [], "origin", "target", "seats")
    return quotas.select(
        "origin",
        "source_size",
        "target",
        "block",
        F.col("won").alias("blocks"),
        n_shards.alias("shards"),
    )
