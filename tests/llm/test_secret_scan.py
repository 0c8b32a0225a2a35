"""Tests for the regex automaton and secret scanner. All credentials in this file are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_base_secrets
from tests.llm.corpora import (
    assert_passed_through,
    awkward_rows,
    documents,
    generate_text,
)
from threadmill.llm.automaton import compile_patterns
from threadmill.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)

PATTERNS = [
    "a(b|c)*d",
    "(?i:ab){2,3}",
    "[^a]b+",
    r"(a|ab)(c|bcd)?\x64{2}",
    "a{3,}|c.d",
    "(?:a?b){0}c",
]

FAKE_SECRETS = {
    "github": "ghp_" + "Zy" * 18,
    "slack": "xoxb-" + "MADE-UP-" * 3,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "Zy" * 12,
    "jwt": ".".join(["eyJ" + "X" * 12, "eyJ" + "Y" * 12, "Z" * 12]),
    "url": "://nobody:näthing@",
    "pem": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\nYYYY=\n-----END TEST PRIVATE KEY-----",
}


def generate_near_misses(count):
    parts = [
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "passwd",
        *"=: '\"",
        "AKIA",
        "ZZZZ999",
        "abc123",
        "é😀",
    ]
    rng = random.Random(2)
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("backwards", [False, True])
def test_single_pass_finds_match_boundaries_for_all_patterns(backwards):
    data = bytes(random.Random(0).choices(b"aaabbcdAB", k=1500))
    automaton = compile_patterns(PATTERNS, anywhere=True, backwards=backwards)
    direction = -1 if backwards else 1
    accept_masks = automaton.accepts[
        automaton.states_after(np.frombuffer(data, np.uint8)[::direction])[::direction]
    ]
    for bit, pattern in enumerate(re.compile(pattern.encode()) for pattern in PATTERNS):
        spans = (
            (start, end)
            for start in range(len(data))
            for end in range(start, min(start + 30, len(data)) + 1)
        )
        expected = {
            start if backwards else end - 1
            for start, end in spans
            if pattern.fullmatch(data, start, end)
        }
        assert expected and set(np.flatnonzero(accept_masks >> bit & 1)) == expected


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = {
        len(compile_patterns([pattern]).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*a(bb|b{2})")
    }
    assert state_counts == {5}


@pytest.mark.parametrize(
    "pattern", ["^a", "a$", "a+?", r"\bx", r"(a)\1", "(?=a)", "(a", "a)", "a*", "é"]
)
def test_rejects_unsupported_or_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_scanner_matches_backtracking_regex_engine():
    texts = [
        text.encode("ascii", "replace").decode() for text in generate_near_misses(5000)
    ]
    actual = {row: spans for row, _, spans in Scanner(BASE_RULES).scan(pa.array(texts))}
    for row, text in enumerate(texts):
        assert [
            (BASE_RULES[rule].kind, start, end)
            for start, rule, end in actual.get(row, [])
        ] == find_base_secrets(text)
    assert {rule for spans in actual.values() for _, rule, _ in spans} == {0, 1, 2}


def test_spans_use_code_point_offsets_and_never_cross_rows(spark):
    texts = [
        *generate_near_misses(200),
        "token=secret: swallowed-by-a-short-match",
        f"{generate_text(0, 30_000)} password{' ' * 3000}={' ' * 700}{'0' * 5000}",
        "0123456789",
        "0123456789",
    ]
    rows = awkward_rows() + list(enumerate(texts, 1000))
    actual = find_secrets(
        documents(spark, rows, partitions=1, secrets=["old"] * len(rows))
    ).collect()
    assert_passed_through(actual, rows)
    assert [row.secrets for row in actual] == [
        find_base_secrets(row.text or "") for row in actual
    ]


def test_each_extended_rule_detects_its_secret_format(spark):
    assert FAKE_SECRETS.keys() == {rule.kind for rule in RULES[len(BASE_RULES) :]}
    actual = find_secrets(
        documents(spark, [(0, f"ü {secret} ü") for secret in FAKE_SECRETS.values()])
    ).collect()
    assert sorted(row.secrets for row in actual) == sorted(
        [(kind, 2, 2 + len(text))] for kind, text in FAKE_SECRETS.items()
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    row_with_secrets = (1, f"é Token = '{'ab12' * 5}' and AKIA{'Z' * 16}{'0f' * 9}.")
    redacted_df = redact_secrets(documents(spark, [row_with_secrets, *awkward_rows()]))
    assert_passed_through(
        redacted_df.collect(), [(1, "é [REDACTED]' and [REDACTED]."), *awkward_rows()]
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_scan_and_redaction_handle_empty_input(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []
