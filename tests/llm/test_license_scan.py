"""Tests for exact and fuzzy matching of license notices."""

import random
import re

import pytest

from tests.compare import executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    awkward_rows,
    documents,
    generate_text,
)
from threadmill.llm.license_scan import (
    MAX_EXCERPT_WORDS,
    TEMPLATES,
    WORD_PATTERN,
    Template,
    find_licenses,
)
from threadmill.llm.queries import license_report

NOTICE = next(template for template in TEMPLATES if template.label == "bsd")

# This notice and the edited notices below are synthetic test data.
LONG_NOTICE = Template("long", generate_text("long notice", MAX_EXCERPT_WORDS))


def collect_license_matches(spark, texts, *args):
    rows = (
        find_licenses(documents(spark, list(enumerate(texts))), *args)
        .orderBy("doc_id")
        .collect()
    )
    return [row.licenses for row in rows]


def test_finds_every_occurrence_of_exact_phrases(spark):
    texts = [
        "CC BY",
        "cc cc by by cc-BY_cc.by cc",
        "All rights\n\nreserved. ALL RIGHTS RESERVED!all rights reservedé all rights",
        "cc by, general public licenses, general-public-license",
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        f"{generate_text(0, 30_000)} This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = [
        *awkward_rows(),
        *enumerate(texts),
        (None, texts[1]),
        (0, texts[0]),
        (0, texts[2]),
    ]
    actual = find_licenses(
        documents(spark, rows, licenses=["old"] * len(rows))
    ).collect()
    assert_passed_through(actual, rows)
    phrases = [
        (template.label, template.words)
        for template in TEMPLATES
        if template.min_similarity == 1
    ]
    for row in actual:
        words = re.findall(WORD_PATTERN, brute_force.lower_ascii(row.text))
        spans = (
            (start, start + len(phrase), label, phrase)
            for label, phrase in phrases
            for start in range(len(words))
        )
        expected = [
            (start, end, label, 1)
            for start, end, label, phrase in spans
            if words[start:end] == phrase
        ]
        assert row.licenses == sorted(expected)


def test_merges_adjacent_diagonals_into_one_match_for_edited_notice(spark):
    words, num_words = NOTICE.words, len(NOTICE.words)
    variants = [
        words,
        [*words[:7], "two", "more", *words[7:]],
        [*words[:6], *words[7:14], "other", *words[15:]],
        words + words,
    ]
    assert collect_license_matches(
        spark,
        [
            f"{generate_text(1, 5)} {' '.join(variant)} {generate_text(2, 5)}"
            for variant in variants
        ],
    ) == [
        [(5, 5 + num_words, "bsd", 1)],
        [(5, 7 + num_words, "bsd", 1 - 2 / num_words)],
        [(5, 4 + num_words, "bsd", 1 - 2 / num_words)],
        [(5, 5 + num_words, "bsd", 1), (5 + num_words, 5 + 2 * num_words, "bsd", 1)],
    ]


def test_rejects_candidates_below_similarity_threshold(spark):
    words, num_words = NOTICE.words, len(NOTICE.words)
    texts = [
        f"{' '.join(words[:14])} {generate_text(1, 20)}",
        " ".join(words[10:] + words[:10]),
        " ".join(words[2:-1]),
    ]
    assert collect_license_matches(spark, texts, [NOTICE]) == [
        [],
        [],
        [(0, num_words - 3, "bsd", 1 - 3 / num_words)],
    ]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError):
        collect_license_matches(spark, [], [Template("none", "...")])


def test_excerpts_give_same_matches_as_full_texts(spark):
    rng = random.Random(3)

    def generate_edited_notice():
        words = rng.choice(TEMPLATES).words
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                [*words, "é\u00a0x"], k=rng.randrange(4)
            )
        return " ".join(words)

    texts = [
        None,
        "",
        *(
            ", ".join(generate_edited_notice() for _ in range(rng.randint(1, 4)))
            for _ in range(500)
        ),
    ]
    matches = collect_license_matches(spark, texts)
    assert matches == collect_license_matches(spark, texts, [*TEMPLATES, LONG_NOTICE])
    assert matches[:2] == [[], []] and any(
        match.similarity < 1 for doc_matches in matches for match in doc_matches
    )


def test_span_too_long_for_template_is_rejected_not_truncated(spark):
    template = Template("letters", "a b c d e f g h i j", 0.7)
    texts = [template.text + " h i j" * repeats for repeats in (1, 2)]
    assert collect_license_matches(spark, texts, [template]) == [
        [(0, 13, "letters", 0.7)],
        [],
    ]


def test_matches_long_template_without_excerpts(spark):
    result_df = find_licenses(
        documents(spark, [(1, f"see {LONG_NOTICE.text}")]), [LONG_NOTICE]
    )
    assert result_df.collect()[0].licenses == [(1, 1 + MAX_EXCERPT_WORDS, "long", 1)]
    assert "excerpt" not in executed_plan(result_df)


def test_report_does_not_shuffle_text_or_copy_word_arrays(spark, tmp_path, capsys):
    documents(spark, [(1, NOTICE.text), (1, NOTICE.text), (None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = license_report(spark, str(tmp_path))
    actual = sorted((row.n_words, row.labels) for row in report_df.collect())
    assert actual == [(0, ""), *[(len(NOTICE.words), "bsd")] * 2]

    report_df.explain("formatted")
    shuffle_inputs = "".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert "n_words#" in shuffle_inputs and not re.search(
        r"\b(text|words|document)#", shuffle_inputs
    )
    codegen_stage_ids = re.findall(
        r"\*\((\d+)\) (?:Generate|BroadcastHashJoin|Project .* AS excerpt)",
        executed_plan(report_df),
    )
    assert len(codegen_stage_ids) == 4 and len(set(codegen_stage_ids)) == 1
