"""Byte-level substring deduplication across documents, using suffix sorting by prefix doubling.

The sort follows Manber and Myers (1993), discarding suffixes once they are unique (Dementiev et al., 2008).
Each position holds the rank of the prefix that starts there. Each round pairs that rank with the rank at a fixed
offset, range-partitions the pairs and sorts each partition, which ranks prefixes of twice the length. Once the length
reaches the threshold, adjacent suffix array entries with equal rank are the duplicate substrings.

Rank pairs take ten times the space of the text. To shrink the sort, suffixes known to be unique are filtered out
first and phrases are deduplicated, as in prefix-free parsing (Boucher et al., 2019).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    Groups,
    lengths_to_offsets,
    byte_strings,
    concat_ranges,
    run_starts,
    mix_bits,
    text_bytes,
)
from threadmill.llm.documents import map_span_gaps, evaluate_once, text_or_empty
from threadmill.llm.passages import (
    Passages,
    ShardedCorpus,
    ShardConfig,
    is_later_occurrence,
    has_earlier_owner,
    hash_to_key_range,
    is_duplicate_across_shards,
)

# A prefix of this many bytes, read as a big-endian integer, serves as its own initial rank.
_RANK_BYTES = 8
_SAMPLES_PER_RANGE = 32
# Average number of substrings that start in each phrase.
_PHRASE_STRINGS = 24
# Positions hashed per block, sized to keep the arrays in the CPU cache.
_CACHED_POSITIONS = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame, threshold: int = 50, sizing: ShardConfig = ShardConfig()
) -> DataFrame:
    """Remove every substring of `threshold` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds `removed_spans`, the maximal removed spans as zero-based `(start, end)` byte offsets, and `kept_bytes`, the
    remaining bytes. A span may split a multi-byte character. Substrings are matched against the original input and
    never cross document boundaries. Duplicates within one document are kept, as is any text shorter than the threshold.

    Null text is treated as empty and null ids sort last. Duplicate rows count as one document. Existing columns with
    the same names as the output columns are overwritten.
    """
    if threshold < _RANK_BYTES:
        raise ValueError(
            f"the threshold must be at least {_RANK_BYTES} bytes, not {threshold}"
        )
    corpus = ShardedCorpus(documents, text_bytes, sizing)
    anchor_length = max(1, threshold * 2 // 3 // _RANK_BYTES) * _RANK_BYTES
    corpus.exchange(
        _KeepSharedCandidates(
            anchor_length,
            threshold,
            corpus.key_ranges(keys_per_position=2 / (threshold - anchor_length + 2)),
        )
    )
    if corpus.positions:
        corpus.exchange(
            _RankDistinctPhrases(
                threshold, corpus.key_ranges(keys_per_position=1 / _PHRASE_STRINGS)
            )
        )

    prefix_length = _RANK_BYTES
    while corpus.positions and 2 * prefix_length < threshold:
        corpus.exchange(
            _Rerank(
                prefix_length,
                _compute_splitters(corpus, prefix_length),
                shortest=threshold - 2 * prefix_length + 1,
            )
        )
        prefix_length *= 2
    if corpus.positions:
        corpus.exchange(
            _KeepLaterDocuments(
                threshold - prefix_length,
                _compute_splitters(corpus, threshold - prefix_length),
            )
        )

    def remove_spans(data: Column) -> Column:
        parts = map_span_gaps(F.col("removed_spans"), F.length(data), data.substr)
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    with_spans = corpus.with_removed_spans(threshold, F.octet_length(text_or_empty()))
    return with_spans.withColumn(
        "kept_bytes", evaluate_once(text_or_empty().cast("binary"), remove_spans)
    )


def _leading_bytes(data: np.ndarray) -> np.ndarray:
    """Return a sliding view that reads the eight bytes at each position as a big-endian integer."""
    return np.ndarray(max(len(data) - _RANK_BYTES + 1, 0), ">u8", data, strides=1)


@dataclass(frozen=True)
class _KeepSharedCandidates:
    """Keeps the bytes of all substrings that may also occur in another document.

    A substring's signature is the minimum hash of its `anchor`-byte n-grams. Equal substrings have equal signatures,
    and adjacent ones usually do, so few signatures are shuffled (winnowing: Schleimer, Wilkerson and Aiken, 2003).
    """

    anchor: int
    threshold: int
    key_ranges: int

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        signatures = np.sort(self._signature_runs(passages)[0])
        distinct = signatures[run_starts(signatures)]
        return hash_to_key_range(distinct, self.key_ranges), [distinct]

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        return is_duplicate_across_shards(columns)

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        signatures, doc_indices, lengths = self._signature_runs(passages)
        groups = Groups(signatures)
        is_shared = (responses.view(bool) | groups.vary(doc_indices))[groups.of_row]
        starts = passages.starts(self.threshold)[np.repeat(is_shared, lengths)]
        return _with_tails(passages, starts, passages.values, self.threshold - 1)

    def _signature_runs(
        self, passages: Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run-length encode the substring signatures, returning each run's signature, document index and length."""
        data = passages.values
        min_hashes = np.empty(max(len(data) - self.threshold + 1, 0), np.uint64)
        for start in range(0, len(min_hashes), _CACHED_POSITIONS):
            end = start + _CACHED_POSITIONS
            min_hashes[start:end] = self._least_hashes(
                data[start : end + self.threshold - 1]
            )
        min_hashes = min_hashes[passages.starts(self.threshold)]
        doc_indices = passages.documents_at_starts(self.threshold)
        run_offsets = np.flatnonzero(run_starts(min_hashes, doc_indices))
        return (
            mix_bits(min_hashes[run_offsets]),
            doc_indices[run_offsets],
            np.diff(run_offsets, append=len(min_hashes)),
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        prefixes = _leading_bytes(data).astype(np.uint64)
        hashes = mix_bits(prefixes)
        for offset in range(_RANK_BYTES, self.anchor, _RANK_BYTES):
            hashes = mix_bits(hashes[:-_RANK_BYTES] + prefixes[offset:])
        window_size = 1
        num_anchors = self.threshold - self.anchor + 1
        while window_size < num_anchors:
            step = min(window_size, num_anchors - window_size)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size = window_size + step
        return hashes


@dataclass(frozen=True)
class _RankDistinctPhrases:
    """Ranks positions by their leading bytes, keeping the earliest of equal phrases and marking the rest as duplicates.

    Phrases are content-defined chunks that overlap so that each substring is fully contained in exactly one.
    """

    threshold: int
    key_ranges: int

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        doc_keys, _, groups = self._phrases(passages)
        return hash_to_key_range(groups.keys[0], self.key_ranges), [
            *groups.keys,
            groups.least(doc_keys).view(np.uint64),
        ]

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        return has_earlier_owner(columns)

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        doc_keys, lengths, groups = self._phrases(passages)
        starts = passages.starts(self.threshold)
        is_duplicate = np.repeat(
            is_later_occurrence(groups, doc_keys, responses), lengths
        )
        ranked = _with_tails(
            passages,
            starts[~is_duplicate],
            _leading_bytes(passages.values),
            self.threshold - _RANK_BYTES,
        )
        duplicate_spans = passages.narrowed(
            starts[is_duplicate], is_duplicate[is_duplicate]
        ).stretches()
        return replace(
            ranked, values=ranked.values.astype(np.uint64), repeats=duplicate_spans
        )

    def _phrases(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, Groups]:
        """Return each phrase's `doc_key` and substring count, and the phrases grouped by 128-bit hash."""
        starts = passages.starts(self.threshold)
        data = passages.values.data
        is_boundary = (
            mix_bits(_leading_bytes(passages.values)[starts].astype(np.uint64))
            < 2**64 // _PHRASE_STRINGS
        )
        phrase_offsets = np.flatnonzero(
            is_boundary | run_starts(starts - np.arange(len(starts)))
        )
        lengths = np.diff(phrase_offsets, append=len(starts))
        extents = zip(
            starts[phrase_offsets].tolist(), (lengths + self.threshold - 1).tolist()
        )
        digests = b"".join(
            xxhash.xxh3_128_digest(data[start : start + size])
            for start, size in extents
        )
        doc_keys = passages.doc_keys[
            passages.documents_at_starts(self.threshold)[phrase_offsets]
        ]
        return (
            doc_keys,
            lengths,
            Groups(*np.frombuffer(digests, np.uint64).reshape(-1, 2).T),
        )


def _with_tails(
    passages: Passages, starts: np.ndarray, values: np.ndarray, tail_length: int
) -> Passages:
    """Select `values` for each run of `starts`, extended by `tail_length` positions to cover its last substring."""
    runs = passages.narrowed(starts, starts)
    lengths = np.diff(runs.bounds) + tail_length
    return replace(
        runs,
        bounds=lengths_to_offsets(lengths),
        values=values[concat_ranges(runs.values[runs.bounds[:-1]], lengths)],
    )


@dataclass(frozen=True)
class _PairSort:
    """Base class for sorting pairs of ranks `offset` positions apart, range-partitioned by `splitters`."""

    offset: int
    splitters: np.ndarray

    def _pairs(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, Groups]:
        starts = passages.starts(self.offset + 1)
        groups = Groups(
            passages.values.take(starts), passages.values[self.offset :].take(starts)
        )
        return starts, passages.documents_at_starts(self.offset + 1), groups

    def _ranges(self, groups: Groups) -> np.ndarray:
        boundaries = np.searchsorted(_pair_sort_keys(*groups.keys), self.splitters)
        return np.repeat(
            np.arange(len(boundaries) + 1),
            np.diff(boundaries, prepend=0, append=len(groups.sizes)),
        )


@dataclass(frozen=True)
class _Rerank(_PairSort):
    """Doubles the ranked prefix length, dropping suffixes unique to one document and runs shorter than `shortest`."""

    shortest: int

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        _, _, groups = self._pairs(passages)
        return self._ranges(groups), groups.keys

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        """Return new ranks that preserve prefix order. The lowest bit flags pairs that occur in multiple shards."""
        groups = Groups(*columns)
        return (
            key_range << 32 | np.arange(len(groups.sizes)) << 1 | (groups.sizes > 1)
        )[groups.of_row]

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        starts, doc_indices, groups = self._pairs(passages)
        ranks = (responses.view(np.uint64) | groups.vary(doc_indices)).take(
            groups.of_row
        )
        is_shared = ranks & 1 == 1
        return passages.narrowed(starts[is_shared], ranks[is_shared], self.shortest)


@dataclass(frozen=True)
class _KeepLaterDocuments(_PairSort):
    """Sorts full-length substrings and keeps those that also occur in an earlier document."""

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        _, doc_indices, groups = self._pairs(passages)
        return self._ranges(groups), [
            *groups.keys,
            groups.least(passages.doc_keys[doc_indices]).view(np.uint64),
        ]

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        return has_earlier_owner(columns)

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        starts, doc_indices, groups = self._pairs(passages)
        is_duplicate = is_later_occurrence(
            groups, passages.doc_keys[doc_indices], responses
        )
        return passages.narrowed(starts[is_duplicate], is_duplicate[is_duplicate])


def _pair_sort_keys(first_ranks: np.ndarray, second_ranks: np.ndarray) -> np.ndarray:
    """Pack rank pairs into order-preserving 16-byte sort keys."""
    return (
        np.column_stack([first_ranks, second_ranks]).astype(">u8").view("S16").ravel()
    )


def _compute_splitters(corpus: ShardedCorpus, offset: int) -> np.ndarray:
    """Compute balanced range partition boundaries for the next sort by sampling a few rank pairs per range."""
    num_ranges = corpus.key_ranges()
    sample_fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / corpus.positions)

    def sample_pairs(passages: Passages) -> pa.RecordBatch:
        starts = passages.starts(offset + 1)
        starts = starts[
            np.random.default_rng(passages.text_keys[:1].view(np.uint64)).random(
                len(starts)
            )
            < sample_fraction
        ]
        pairs = _pair_sort_keys(
            passages.values[starts], passages.values[starts + offset]
        )
        return pa.record_batch(
            {"pair": byte_strings(pairs, np.arange(len(pairs) + 1)).cast(pa.binary())}
        )

    # Each task picks splitters at a fixed stride from its own partition of the sorted samples, starting at the first row.
    sorted_samples = corpus.rows(sample_pairs, "pair binary").distinct().orderBy("pair")
    splitter_rows = sorted_samples.filter(
        F.monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0
    ).collect()
    return np.unique(np.array([bytes(row["pair"]) for row in splitter_rows], "S16"))
