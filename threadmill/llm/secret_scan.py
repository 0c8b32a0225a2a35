"""Detect and redact credentials using one automaton for all rules. Requires no shuffle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import chunk_slices, text_bytes
from threadmill.llm.automaton import SEPARATOR, compile_patterns
from threadmill.llm.documents import text_or_empty

_CHUNK_BYTES = 2 << 20
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as the non-overlapping, leftmost-longest matches of `pattern`.

    A match is discarded if it is shorter than `min_bytes` or doesn't also match `confirm`. It still consumes its input.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"

# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}+",
        confirm=f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}{{12,}}",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_bytes=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("google", r"AIza[\w-]+", min_bytes=39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=32),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=40),
    Rule("url", r"://[\w.%+-]+:[^\s/@]+@"),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets`: `(kind, start, end)` spans in zero-based code point offsets, sorted by start, then rule order.

    Spans of different kinds may overlap. Rows are scanned independently; null or empty text yields no spans.
    """
    scanner = Scanner(rules)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, text, spans in scanner.scan(texts):
            char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
            char_bounds = np.searchsorted(
                char_starts, [(start, end) for start, _, end in spans]
            ).tolist()
            spans_by_row[row] = [
                (rules[rule_id].kind, *bounds)
                for (_, rule_id, _), bounds in zip(spans, char_bounds)
            ]
        return pa.array(spans_by_row, _SPANS_TYPE)

    return documents.withColumn("secrets", find_spans(text_or_empty()))


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans. Other text and nulls are unchanged."""
    scanner = Scanner(rules)

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text, spans in scanner.scan(texts):
            parts, cursor = [], 0
            for start, _, end in spans:
                if start >= cursor:
                    parts.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted[row] = (
                mask.encode().join([*parts, text[cursor:]]).decode(errors="replace")
            )
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(redact_or_null(text_or_empty()), "text")
    )


class Scanner:
    """Finds match starts for all rules in one reverse pass, then scans forward from only those to find their ends."""

    def __init__(self, rules: Sequence[Rule]):
        self._beginnings = compile_patterns(
            [rule.pattern for rule in rules], anywhere=True, backwards=True
        )
        self._followers = [_ForwardMatcher(rule) for rule in rules]

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, bytes, list[tuple[int, int, int]]]]:
        """Yield the index, bytes and sorted `(start, rule_id, end)` byte spans of each text that contains secrets."""
        for chunk in chunk_slices(texts, _CHUNK_BYTES):
            data, bounds = text_bytes(texts[chunk])
            data = np.insert(data, bounds[1:], SEPARATOR)
            bounds = bounds + np.arange(len(bounds))
            spans = sorted(self._spans(data))
            rows = (
                np.searchsorted(bounds, [start for start, _, _ in spans], "right") - 1
            )
            for row, group in groupby(zip(rows.tolist(), spans), itemgetter(0)):
                offset = int(bounds[row])
                text = data[offset : bounds[row + 1] - 1].tobytes()
                yield chunk.start + row, text, [
                    (pos - offset, rule_id, end - offset)
                    for _, (pos, rule_id, end) in group
                ]

    def _spans(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        accepts = self._beginnings.accepts
        states = self._beginnings.states_after(data[::-1])[::-1]
        starts = np.flatnonzero((accepts != 0).take(states))
        for rule_id, matcher in enumerate(self._followers):
            end = 0
            for start in starts[accepts[states[starts]] >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end, is_valid = matcher.longest(data.data, start)
                    if is_valid:
                        yield start, rule_id, end


class _ForwardMatcher:
    """Runs a single rule's automaton forward from a known match start."""

    _MATCHED, _CONFIRMED = 1, 2

    def __init__(self, rule: Rule):
        automaton = compile_patterns([rule.pattern, rule.confirm or rule.pattern])
        self._next = automaton.transitions[:, automaton.byte_classes].tolist()
        self._accepts = automaton.accepts.tolist()
        self._min_bytes = rule.min_bytes

    def longest(self, data: memoryview, start: int) -> tuple[int, bool]:
        """Return the end offset of the longest match and whether that match passes the rule's checks."""
        dead_state = self._next[0][SEPARATOR]
        state, pos, end, accept_flags = 0, start, start, 0
        while (state := self._next[state][data[pos]]) != dead_state:
            pos += 1
            if self._accepts[state] & self._MATCHED:
                end, accept_flags = pos, self._accepts[state]
        return (
            end,
            bool(accept_flags & self._CONFIRMED) and end - start >= self._min_bytes,
        )
