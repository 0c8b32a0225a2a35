"""Detect the language of comments that don't declare one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import UNDETERMINED_LANGUAGE, language_code, tokens

# Every task receives a full copy of the language profiles, so their size is capped.
MAX_STOP_WORDS = 100_000


def detect_language(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each comment's `language` and whether it was `detected` from the stop words in `profiles`.

    A declared language is preserved. Otherwise the language with the most distinct stop words in the
    text is chosen, with ties broken by code point order. Comments are scanned once without a shuffle,
    and only those with an undetermined language are tokenized.
    """
    stop_words = (
        profiles.select("language", F.lower("word").alias("word")).dropna().distinct()
    )
    if stop_words.count() > MAX_STOP_WORDS:
        raise ValueError(
            f"profiles may hold up to {MAX_STOP_WORDS} stop words; train a language model on more"
        )
    words_by_language = stop_words.groupBy("language").agg(
        F.collect_list("word").alias("words")
    )
    profiles_array = words_by_language.select(
        F.collect_list(F.struct("language", "words"))
    ).scalar()

    def select_best_language(comment_tokens: Column) -> Column:
        def build_sort_key(profile: Column) -> Column:
            match_count = F.size(F.array_intersect(profile["words"], comment_tokens))
            return F.when(
                match_count > 0,
                F.struct(-match_count, profile["language"].alias("language")),
            )

        return F.array_min(F.transform("profiles", build_sort_key))["language"]

    comments = events.select(
        "comment_id", "text", language_code(F.col("language")).alias("language")
    )
    # Bind the tokens to a lambda argument so they are computed once per comment rather than once per profile.
    detected_language = F.when(
        F.col("language") == UNDETERMINED_LANGUAGE,
        F.transform(F.array(tokens("text")), select_best_language)[0],
    )
    with_detection = comments.withColumn("profiles", profiles_array).withColumn(
        "guess", detected_language
    )
    return with_detection.select(
        "comment_id", F.coalesce("guess", "language"), F.isnotnull("guess")
    ).toDF("comment_id", "language", "detected")
