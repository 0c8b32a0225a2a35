"""Rules for cleaning, routing and tokenizing comment text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDETERMINED_LANGUAGE = "und"

# Exclusive upper bounds, in code points of cleaned text, for `light` and `standard`; the rest is `heavy`.
LIGHT_LENGTH_THRESHOLD = 32
STANDARD_LENGTH_THRESHOLD = 280

# A literal backslash followed by one or more `s` characters. Default normalization replaces it with a space.
BACKSLASH_S = r"\\s+"

# Token delimiters, as the body of a regex character class: Unicode whitespace and U+001C to U+001F.
SEPARATORS = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A run of letters, digits and combining marks, or one symbol.
_WORD_OR_EMOJI = r"[\p{LD}\p{M}]+|\p{So}"


def has_text(text: Column | str) -> Column:
    """Check for any character other than U+0020, including tabs and line breaks. Null input returns null."""
    return F.trim(text) != ""


def text_or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest, used as a fixed-size key in shuffles and state.

    Null maps to an empty digest. A nullable digest would be recomputed for the null check in every join on it.
    """
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def normalized_text(text: Column) -> Column:
    """Apply the default normalization: trim U+0020, lowercase, and replace `BACKSLASH_S` with a space.

    Actual whitespace is not collapsed. This remains the default because stored routes and embeddings
    were computed with it; `normalize_case_and_whitespace` is the stricter alternative.
    """
    lowercase_text = F.lower(F.trim(text))
    return F.when(
        text.contains("\\"), F.regexp_replace(lowercase_text, BACKSLASH_S, " ")
    ).otherwise(lowercase_text)


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase, collapse each run of ASCII whitespace to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s{2,}|[\t-\r]", " "))


def language_or_undetermined(language: Column) -> Column:
    """Return the declared language, or `und` if it is null or empty."""
    return F.when(language != "", language).otherwise(UNDETERMINED_LANGUAGE)


def language_code(language: Column) -> Column:
    """Return the language code used for results: lowercased, untrimmed, and `und` if null or empty."""
    return F.lower(language_or_undetermined(language))


def primary_language(language: Column) -> Column:
    """Return the primary language subtag, e.g. `pt` for ` PT-br`, or null if missing or undetermined."""
    code = F.substring_index(F.lower(F.trim(language)), "-", 1)
    return F.when(~code.isin("", UNDETERMINED_LANGUAGE), code)


def task_type(text: Column | str) -> Column:
    """Return the worker class that a cleaned text is routed to, based on its length."""
    length = F.length(text)
    return (
        F.when(length < LIGHT_LENGTH_THRESHOLD, "light")
        .when(length < STANDARD_LENGTH_THRESHOLD, "standard")
        .otherwise("heavy")
    )


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split on `SEPARATORS`. Punctuation stays attached; null returns an empty array."""
    return F.array_remove(F.split(F.lower(text_or_empty(text)), f"[{SEPARATORS}]"), "")


def words(text: Column | str) -> Column:
    """Extract distinct lowercase alphanumeric tokens and emoji as features for trained models."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_WORD_OR_EMOJI), 0)
    )


def has_token(lowercase_text: Column, word: str) -> Column:
    """Check whether `word` is a token of text that is already lowercased.

    A substring prefilter rules out nearly every row, and the regex then checks only the two characters
    adjacent to each occurrence. This is about three times as fast as building the token array.
    """
    escaped_word = re.escape(word)
    token_pattern = (
        f"{escaped_word}(?<![^{SEPARATORS}]{escaped_word})(?![^{SEPARATORS}])"
    )
    return lowercase_text.contains(word) & lowercase_text.rlike(token_pattern)
