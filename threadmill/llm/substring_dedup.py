"""Word-level substring deduplication, by searching for duplicate n-grams at doubling lengths."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    Groups,
    lengths_to_offsets,
    hash_pair,
    hash_strings,
    run_starts,
)
from threadmill.llm.documents import (
    map_span_gaps,
    evaluate_once,
    text_or_empty,
    split_words,
)
from threadmill.llm.passages import (
    Passages,
    ShardedCorpus,
    ShardConfig,
    is_later_occurrence,
    has_earlier_owner,
    hash_to_key_range,
    is_duplicate_across_shards,
)

# Shorter n-grams repeat by chance, so a level below this length would prune few candidates.
MIN_LEVEL_LENGTH = 4


def remove_repeated_words(
    documents: DataFrame, window: int = 20, sizing: ShardConfig = ShardConfig()
) -> DataFrame:
    """Remove every n-gram of `window` words that also occurs earlier in its document or in one with a smaller id.

    Adds `removed_spans`, the maximal removed spans as zero-based `(start, end)` word offsets, and `kept_text`, the
    remaining words joined by single spaces. Words are split on ASCII whitespace and compared without normalization.
    Windows are matched against the original input, so the first occurrence is always kept, as is any text with fewer
    than `window` words.

    Only n-grams that are duplicated at one length are extended to twice that length: 5, 10 and 20 words by default.
    The search stops early once no candidates remain. Full windows are compared by a 128-bit hash.

    Null text is treated as empty and null ids sort last. Duplicate rows count as one document. Existing columns with
    the same names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    corpus = ShardedCorpus(documents, _word_hashes, sizing)
    hashed_length = 1
    for length in level_lengths(window):
        if corpus.positions:
            corpus.exchange(
                _KeepRepeated(hashed_length, length, window, corpus.key_ranges())
            )
        hashed_length = length
    if corpus.positions:
        corpus.exchange(
            _KeepLaterOccurrences(window - hashed_length, corpus.key_ranges())
        )

    def remove_spans(words: Column) -> Column:
        parts = map_span_gaps(
            F.col("removed_spans"),
            F.size(words),
            lambda start, count: F.slice(words, start, count),
        )
        return F.array_join(F.flatten(parts), " ")

    all_words = split_words(text_or_empty())
    return corpus.with_removed_spans(window, F.size(all_words)).withColumn(
        "kept_text", evaluate_once(all_words, remove_spans)
    )


def level_lengths(window: int) -> list[int]:
    """Return the n-gram lengths to search before the full window. Each is half of the next, rounded up."""
    lengths = [(window + 1) // 2]
    while (lengths[0] + 1) // 2 >= MIN_LEVEL_LENGTH:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        hash_strings(tokens.flatten())[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class _KeepRepeated:
    """Extends n-gram hashes from `known` to `length` words, keeping duplicate spans long enough for a full window."""

    known: int
    length: int
    window: int
    key_ranges: int

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        hashes = np.sort(self._extended(passages)[1])
        distinct = hashes[run_starts(hashes)]
        return hash_to_key_range(distinct, self.key_ranges), [distinct]

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        return is_duplicate_across_shards(columns)

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        starts, hashes = self._extended(passages)
        groups = Groups(hashes)
        is_duplicate = (responses.view(bool) | (groups.sizes > 1))[groups.of_row]
        return passages.narrowed(
            starts[is_duplicate],
            hashes[is_duplicate],
            shortest=self.window - self.length + 1,
        )

    def _extended(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        last_offset = self.length - self.known
        starts = passages.starts(last_offset + 1)
        return starts, reduce(
            hash_pair,
            (
                passages.values[starts + offset]
                for offset in (*range(0, last_offset, self.known), last_offset)
            ),
        )


@dataclass(frozen=True)
class _KeepLaterOccurrences:
    """Combines half-window hashes `offset` words apart into full windows, keeping those with an earlier occurrence."""

    offset: int
    key_ranges: int

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        _, doc_indices, groups = self._windows(passages)
        min_doc_keys = groups.least(passages.doc_keys[doc_indices])
        return hash_to_key_range(groups.keys[0], self.key_ranges), [
            *groups.keys,
            min_doc_keys.view(np.uint64),
        ]

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        return has_earlier_owner(columns)

    def apply(self, passages: Passages, responses: np.ndarray) -> Passages:
        starts, doc_indices, groups = self._windows(passages)
        is_duplicate = is_later_occurrence(
            groups, passages.doc_keys[doc_indices], responses
        )
        # The two-key sort is stable, so a document's first occurrence sorts before its later ones.
        is_duplicate[groups.order] |= ~run_starts(
            groups.of_row[groups.order], doc_indices[groups.order]
        )
        return passages.narrowed(starts[is_duplicate], is_duplicate[is_duplicate])

    def _windows(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, Groups]:
        starts = passages.starts(self.offset + 1)
        left_hashes = passages.values[starts]
        right_hashes = passages.values[starts + self.offset]
        return (
            starts,
            passages.documents_at_starts(self.offset + 1),
            Groups(hash_pair(left_hashes, right_hashes), right_hashes),
        )
