"""Tests for text cleaning, routing and language detection."""

import pytest
from pyspark.sql import functions as F

from tests.builders import comment, comments, table
from tests.compare import sorted_rows
from threadmill import schemas
from threadmill.functions.text import primary_language
from threadmill.operators import cleaning
from threadmill.operators.extraction import to_events
from threadmill.operators.language import detect_language

# (synthetic input, default output, output with collapse_whitespace). A None output means the row is dropped.
TEXTS = [
    (None, None, None),
    ("", None, None),
    ("   ", None, None),
    ("\t\n", "\t\n", None),
    ("\xa0", "\xa0", "\xa0"),
    ("  Fine WORK!  ", "fine work!", "fine work!"),
    ("A  b\tC \r\n", "a  b\tc \r\n", "a b c"),
    ("C:\\Users\\Sam", "c:\\users am", "c:\\users\\sam"),
    ("\\SSs", " ", "\\sss"),
    ("ÉTÉ ΟΔΟΣ İ", "été οδος i̇", "été οδος i̇"),
]


@pytest.mark.parametrize("collapse_whitespace", [False, True])
def test_clean_normalizes_text_and_drops_empty_rows(spark, collapse_whitespace):
    df = comments(
        spark, *(comment(comment_id, case[0]) for comment_id, case in enumerate(TEXTS))
    )
    expected = [
        (comment_id, case[1 + collapse_whitespace])
        for comment_id, case in enumerate(TEXTS)
    ]
    assert sorted_rows(cleaning.clean(df, collapse_whitespace), "id", "text") == [
        row for row in expected if row[1]
    ]


def test_only_extraction_replaces_an_empty_language(spark):
    df = comments(
        spark,
        *(
            comment(comment_id, language=code)
            for comment_id, code in enumerate([None, "", " EN"])
        )
    )

    def collect_languages(events_df):
        return [row["language"] for row in events_df.collect()]

    assert collect_languages(cleaning.clean(df)) == ["und", "", " en"]
    assert collect_languages(to_events(df)) == ["und", "und", " EN"]


def test_primary_language(spark):
    expected = {
        " PT-br ": "pt",
        "en": "en",
        "UND": None,
        "und-x": None,
        "-x": None,
        "": None,
        None: None,
    }
    codes_df = table(spark, "code string", [(code,) for code in expected])
    assert (
        dict(codes_df.select("code", primary_language(F.col("code"))).collect())
        == expected
    )


def test_routing_counts_code_points(spark):
    df = comments(
        spark, *(comment(length, "🙂" * length) for length in (31, 32, 279, 280))
    )
    assert sorted_rows(cleaning.route(df), "id", "task_type") == [
        (31, "light"),
        (32, "standard"),
        (279, "standard"),
        (280, "heavy"),
    ]


def test_detection_counts_distinct_stop_words(spark):
    stop_words = [
        ("nl", "DE"),
        ("nl", "het"),
        ("fr", "de"),
        ("fr", "le"),
        ("nl", "het"),
    ]
    df = comments(
        spark,
        comment(1, "De het", language="UND"),
        comment(2, "de"),
        comment(3, "het het het le", language=""),
        comment(4, "het! unknown"),
        comment(5, None),
        comment(6, "het", language="EN"),
    )
    assert sorted_rows(
        detect_language(
            to_events(df), table(spark, schemas.LANGUAGE_PROFILE_SCHEMA, stop_words)
        )
    ) == [
        (1, "nl", True),
        (2, "fr", True),
        (3, "fr", True),
        (4, "und", False),
        (5, "und", False),
        (6, "en", False),
    ]
