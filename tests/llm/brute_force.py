"""Brute-force reference implementations that compute expected results for the corpus operators."""

import re
from itertools import combinations, groupby

import numpy as np
import xxhash

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def order_of(doc_id):
    return float("inf") if doc_id is None else doc_id


def simhash(text, shingle_words, weight):
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    tokens = words(lower_ascii(text))
    terms = [
        " ".join(tokens[i : i + shingle_words]).encode()
        for i in range(max(len(tokens) - shingle_words + 1, 1))
    ]
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], np.uint64)
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    ) * 2 - 1
    votes = np.array([weight(term) if tokens else 0 for term in terms]) @ signs
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def pairs_within_distance(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def flag_repeated_units(sequences, window, within_documents):
    """For each `(doc_id, units)` row, yield flags marking the units covered by a previously seen n-gram."""
    first_doc_by_ngram = {}
    for doc_id, units in sequences:
        for start in range(len(units) - window + 1):
            ngram = units[start : start + window]
            first_doc_by_ngram[ngram] = min(
                first_doc_by_ngram.get(ngram, float("inf")), order_of(doc_id)
            )
    for doc_id, units in sequences:
        is_duplicate, seen = [False] * len(units), set()
        for start in range(len(units) - window + 1):
            ngram = units[start : start + window]
            if (
                first_doc_by_ngram[ngram] < order_of(doc_id)
                or within_documents
                and ngram in seen
            ):
                is_duplicate[start : start + window] = [True] * window
            seen.add(ngram)
        yield is_duplicate


def flags_to_spans(flags):
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def find_base_secrets(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
