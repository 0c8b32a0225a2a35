"""License notice detection by aligning documents with templates on shared word n-grams.

An n-gram at word i of a document and word j of a template is a hit on diagonal i - j. A notice produces many hits on
one diagonal, or on nearby diagonals if words were inserted or deleted. These candidate spans are then verified against
the template by word-level edit distance, using a short excerpt attached to the hits. Uses only built-in Spark
functions.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.documents import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    keys,
    lower_ascii,
    evaluate_once,
    ngram_text,
    text_or_empty,
    word_ngrams,
    split_words,
)

# Matches digits, lower-case ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limits the size of the broadcast template n-gram table and of the alphabet used to encode templates.
MAX_TEMPLATE_WORDS = 50_000

# Maximum excerpt length shuffled with a hit. Above this, spurious hits could shuffle more data than the full texts.
MAX_EXCERPT_WORDS = 100

_FIRST_CODE_POINT = 0x100


@dataclass(frozen=True)
class Template:
    """License text that assigns `label` to spans reaching `min_similarity`. A value of 1 requires an exact phrase."""

    label: str
    text: str
    min_similarity: float = 0.8

    @property
    def words(self) -> list[str]:
        """The template's words, tokenised the same way as documents."""
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    @property
    def edits(self) -> int:
        """The maximum number of word insertions, deletions and substitutions allowed."""
        return int(len(self.words) * (1 - self.min_similarity) + 1e-9)

    @property
    def reach(self) -> int:
        """The number of words needed to verify a span: the maximum match length plus one."""
        return len(self.words) + self.edits + 1


BASE_PHRASES = (
    Template("cc-by", "cc by", 1),
    Template("gpl", "general public license", 1),
    Template("reserved", "all rights reserved", 1),
)

# Names and standard notices of common licenses. An exact match is required where one word distinguishes two licenses.
TEMPLATES = (
    *BASE_PHRASES,
    Template("apache-2.0", "Apache License, Version 2.0", 1),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by-nc", "CC BY-NC", 1),
    Template("cc-by-nd", "CC BY-ND", 1),
    Template("cc-by-sa", "CC BY-SA", 1),
    Template("cc0", "CC0 1.0", 1),
    Template(
        "gnu-notice",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "GNU General Public License, version 2", 1),
    Template("gpl-3.0", "GNU General Public License, version 3", 1),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("mit", "the MIT License", 1),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def license_words() -> Column:
    """Tokenise `text` into the word array that match positions refer to."""
    return split_words(lower_ascii(text_or_empty()), WORD_PATTERN)


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Add `licenses`, a sorted array of `(start, end, label, similarity)` matches with 0-based word offsets.

    `similarity` is 1 - (word-level edit distance / template length). Every occurrence of an exact phrase is found; a
    fuzzy match needs at least one intact n-gram of `gram_words` words. A null or empty text has no matches. Each row
    is matched on its own text regardless of its id, and an existing `licenses` column is replaced.

    Texts are shuffled only if they are used downstream or a template's `reach` exceeds `MAX_EXCERPT_WORDS`.
    """
    lengths = [len(template.words) for template in templates]
    if (
        not lengths
        or min(gram_words, *lengths) < 1
        or sum(lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"k-grams and templates need at least one word, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    ngrams = _document_ngrams(
        documents, sorted({min(gram_words, length) for length in lengths})
    )
    hits = ngrams.join(
        F.broadcast(_template_ngrams(documents.sparkSession, templates, gram_words)),
        "gram",
    )
    bands = _merge_diagonals(hits.withColumn("excerpt", _excerpt()))
    if max(template.reach for template in templates) <= MAX_EXCERPT_WORDS:
        return _match_on_excerpts(documents, bands, templates)
    return _match_on_texts(documents, bands, templates)


def _match_on_excerpts(
    documents: DataFrame, bands: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    candidate = F.struct("template", "start", "end")
    match = evaluate_once(
        F.split("excerpt", " "),
        lambda words: _verify_candidate(candidate, words, templates, F.col("start")),
    )
    matches = bands.groupBy(*DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(match)).alias("licenses")
    )
    return join_on_document_keys(documents, matches).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _match_on_texts(
    documents: DataFrame, bands: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    candidates = bands.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("template", "start", "end")).alias("licenses")
    )
    spans = F.col("licenses")
    verified = evaluate_once(
        license_words(),
        lambda words: F.transform(
            spans, lambda span: _verify_candidate(span, words, templates)
        ),
    )
    matches = F.sort_array(F.array_compact(verified))
    return join_on_document_keys(documents, candidates).withColumn(
        "licenses", F.when(spans.isNull(), F.array()).otherwise(matches)
    )


def _document_ngrams(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per n-gram. Codegen shares a document's `words` across rows; a shuffle or cache would copy it."""
    tokenised = documents.select(*keys(), license_words().alias("words"))
    ngrams = word_ngrams(F.col("words"), max(sizes), F.size("words"))
    exploded = tokenised.select(
        *DOCUMENT_KEYS, "words", F.posexplode(ngrams).alias("position", "run")
    )
    hashes = F.array(*(F.xxhash64(ngram_text(F.col("run"), size)) for size in sizes))
    return exploded.select(
        *DOCUMENT_KEYS, "words", "position", F.explode(hashes).alias("gram")
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    rows = []
    for index, template in enumerate(templates):
        words, edits = template.words, template.edits
        size = min(gram_words, len(words))
        offsets = range(len(words) - size + 1)
        # Each edit invalidates at most `size` n-grams.
        metadata = {
            "template": index,
            "length": len(words),
            "edits": edits,
            "quorum": len(offsets) - size * edits,
        }
        for offset, previous in zip(offsets, ["", *words]):
            ngram = " ".join(words[offset : offset + size])
            rows.append(
                {
                    **metadata,
                    "reach": template.reach,
                    "place": offset,
                    "previous": previous,
                    "gram": ngram,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "gram", F.xxhash64("gram")
    )


def _excerpt() -> Column:
    """Return `reach` words starting at a hit's diagonal, or null if the preceding hit has the same excerpt."""
    position = F.col("position")
    is_run_start = ~F.get("words", position - 1).eqNullSafe(F.col("previous"))
    start = F.greatest(position - F.col("place"), F.lit(0))
    return F.when(
        is_run_start,
        F.array_join(
            F.slice("words", (start + 1).cast("int"), F.col("reach").cast("int")), " "
        ),
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Return a span for each diagonal band with enough hits, anchored on its first and last template n-grams."""
    group_keys = [*DOCUMENT_KEYS, "template", "length", "edits", "quorum"]
    diagonals = hits.groupBy(
        *group_keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(
        F.size(F.collect_set("place")).alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.max("excerpt").alias("excerpt"),
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits")
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.count_if("opens").over(window)
    )
    bands = banded.groupBy(*group_keys, "band").agg(
        F.sum("votes").alias("votes"),
        F.greatest(F.min(F.struct("first", "diagonal"))["diagonal"], F.lit(0)).alias(
            "start"
        ),
        (F.max(F.struct("last", "diagonal"))["diagonal"] + F.col("length")).alias(
            "end"
        ),
        F.min_by("excerpt", F.struct("first", "diagonal")).alias("excerpt"),
    )
    return bands.filter("votes >= quorum AND start < end")


def _verify_candidate(
    candidate: Column,
    words: Column,
    templates: Sequence[Template],
    offset: Column | int = 0,
) -> Column:
    """Return the candidate's match, or null if it exceeds the template's maximum edit distance.

    `words` holds the document's words starting at `offset`. Each word is encoded as one character so that
    `levenshtein` computes word-level edit distance.
    """
    templates_json = json.dumps([_encode_template(template) for template in templates])
    fields = "label: string, edits: int, spelling: string, letters: map<string, string>"
    encoded_templates = F.from_json(F.lit(templates_json), f"array<struct<{fields}>>")

    template = encoded_templates[candidate["template"]]
    start = candidate["start"]
    end = F.least(candidate["end"], offset + F.size(words))
    span = F.slice(words, (start - offset + 1).cast("int"), (end - start).cast("int"))
    encoded_span = F.array_join(
        F.transform(span, lambda word: template["letters"][word]), "", "?"
    )
    edit_distance = F.levenshtein(encoded_span, template["spelling"])
    similarity = 1 - edit_distance / F.length(template["spelling"])
    match = (
        start.alias("start"),
        end.alias("end"),
        template["label"].alias("label"),
        similarity.alias("similarity"),
    )
    return F.when(edit_distance <= template["edits"], F.struct(*match))


def _encode_template(template: Template) -> dict:
    word_to_char = {
        word: chr(_FIRST_CODE_POINT + i) for i, word in enumerate(template.words)
    }
    encoded = "".join(word_to_char[word] for word in template.words)
    return {
        "label": template.label,
        "edits": template.edits,
        "spelling": encoded,
        "letters": word_to_char,
    }
