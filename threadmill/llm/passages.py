"""Shard a corpus into passages and find duplicate text windows by shuffling packed keys.

One Spark row per window would cost several times the corpus size in row overhead. Instead, each row holds a shard of
a few megabytes, and each shard emits one row per key range with its distinct keys in that range. Even a hot key
reaches its range only once per shard. Task memory scales with the shard size or the longest document, if larger.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    Groups,
    lengths_to_offsets,
    byte_strings,
    chunk_slices,
    concat_ranges,
    run_starts,
    text_bytes,
)
from threadmill.llm.documents import join_on_document_keys, keys, text_or_empty
from threadmill.sources.scratch import Scratch

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ShardConfig:
    """The bytes of text per shard and the number of keys a task sorts at a time. Neither affects the results."""

    shard_bytes: int = 2 << 20
    keys_per_range: int = 500_000


@dataclass(frozen=True)
class Passages:
    """The remaining candidate spans of a shard's documents, concatenated, with one value per position."""

    doc_keys: np.ndarray
    text_keys: np.ndarray
    documents: np.ndarray  # Index of each passage's document in the key arrays.
    origins: np.ndarray  # Start offset of each passage within its document.
    bounds: np.ndarray
    values: np.ndarray
    # Position ranges confirmed as duplicates, as (document, start offset, length) rows.
    repeats: np.ndarray = field(default_factory=lambda: np.empty((0, 3), np.int64))

    def starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of `length` values that fits within a passage."""
        return concat_ranges(self.bounds[:-1], self._windows(length))

    def documents_at_starts(self, length: int) -> np.ndarray:
        """Return the document index for each position in `starts(length)`."""
        return np.repeat(self.documents, self._windows(length))

    def narrowed(
        self, positions: np.ndarray, values: np.ndarray, shortest: int = 1
    ) -> "Passages":
        """Return the passages restricted to runs of at least `shortest` consecutive `positions`, with new values."""
        is_boundary = np.append(run_starts(positions - np.arange(len(positions))), True)
        is_boundary[np.searchsorted(positions, self.bounds)] = True
        run_bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(run_bounds)
        keep_mask = lengths >= shortest
        starts = positions[run_bounds[:-1][keep_mask]]
        passage_indices = np.searchsorted(self.bounds, starts, "right") - 1
        return replace(
            self,
            documents=self.documents[passage_indices],
            origins=self.origins[passage_indices]
            + starts
            - self.bounds[passage_indices],
            bounds=lengths_to_offsets(lengths[keep_mask]),
            values=values[np.repeat(keep_mask, lengths)],
        )

    def stretches(self) -> np.ndarray:
        """Return the passages followed by `repeats`, as (document, start offset, length) rows."""
        return np.vstack(
            [
                np.column_stack([self.documents, self.origins, np.diff(self.bounds)]),
                self.repeats,
            ]
        )

    def covered(self, length: int) -> pa.Array:
        """Merge the windows of `length` starting at each position in `stretches` into maximal spans per document."""
        doc_indices, starts, counts = np.unique(self.stretches(), axis=0).T
        ends = starts + counts - 1 + length
        is_span_start = run_starts(doc_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        span_bounds = [
            starts[is_span_start].astype(np.int32),
            ends[np.roll(is_span_start, -1)].astype(np.int32),
        ]
        offsets = np.searchsorted(
            doc_indices[is_span_start], np.arange(len(self.doc_keys) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        )

    def as_row(self) -> dict[str, list]:
        """Serialise the passages into the columns of a shard row."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return {
            "positions": [len(self.values)],
            "packed": [zstandard.compress(buffer.getbuffer(), level=1)],
        }

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> "Passages":
        """Deserialise the passages from the `packed` column of a shard row."""
        return cls(**np.load(io.BytesIO(zstandard.decompress(packed.as_py()))))

    def _windows(self, length: int) -> np.ndarray:
        return np.maximum(np.diff(self.bounds) - length + 1, 0)


class ShuffleRound(Protocol):
    """One request/reply round of key shuffling across all shards."""

    def ask(self, passages: Passages) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the range ids (ascending) and the 64-bit columns of a shard's distinct keys."""

    def answer(self, key_range: int, columns: list[np.ndarray]) -> np.ndarray:
        """Compute a reply for every key that the shards sent to one range."""

    def apply(self, passages: Passages, replies: np.ndarray) -> Passages:
        """Return a shard's remaining passages, given the raw reply bytes in the order its keys were sent."""


class ShardedCorpus:
    """Documents deduplicated by text (keeping the smallest id) and stored as shards in the shared scratch directory.

    `split` converts an Arrow array of texts into per-position values and the boundary offsets between texts.
    """

    def __init__(
        self,
        documents: DataFrame,
        split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        sizing: ShardConfig,
    ):
        def make_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_slices(batch["text"], sizing.shard_bytes):
                    doc_keys, text_keys, texts = batch[chunk].columns
                    values, bounds = split(texts)
                    index = np.arange(len(texts), dtype=np.int32)
                    passages = Passages(
                        doc_keys.to_numpy(),
                        text_keys.to_numpy(),
                        index,
                        0 * index,
                        bounds,
                        values,
                    )
                    yield pa.record_batch(passages.as_row())

        self._documents = documents
        self._sizing = sizing
        self._scratch = Scratch(documents.sparkSession, "passages")
        deduplicated = documents.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").alias("doc_id")
        )
        shards = deduplicated.select(*keys(), "text").mapInArrow(
            make_shards, "positions long, packed binary"
        )
        self._store(shards.withColumn("shard", F.monotonically_increasing_id()))

    def key_ranges(self, keys_per_position: float = 1.0) -> int:
        """Return the number of ranges to partition the next round's keys into."""
        return (
            int(self.positions * keys_per_position) // self._sizing.keys_per_range + 1
        )

    def rows(
        self, map_fn: Callable[[Passages], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `map_fn` to each shard and return the resulting rows."""

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                map_fn(Passages.unpack(packed))
                for batch in batches
                for packed in batch["packed"]
            )

        return self._shards.select("packed").mapInArrow(map_shards, schema)

    def exchange(self, shuffle_round: ShuffleRound) -> None:
        """Shuffle keys to their ranges and replies back to their shards, then store the remaining passages."""
        previous_shards = self._shards
        replies = self._scratch.keep(_compute_replies(previous_shards, shuffle_round))
        self._store(_apply_replies(previous_shards, replies, shuffle_round))
        self._scratch.release(previous_shards, replies)

    def with_removed_spans(self, window: int, doc_length: Column) -> DataFrame:
        """Return the documents with `removed_spans`, the spans covered by a `window` at each remaining position.

        Later exact duplicates of a text were not sharded. All their windows are duplicates, so the full `doc_length`
        is removed, provided it is at least one window long.
        """

        def build_spans(passages: Passages) -> pa.RecordBatch:
            columns = [passages.doc_keys, passages.text_keys, passages.covered(window)]
            return pa.record_batch(columns, ["doc_key", "text_key", "removed_spans"])

        joined = join_on_document_keys(
            self._documents,
            self.rows(
                build_spans, f"doc_key long, text_key long, removed_spans {_SPANS_TYPE}"
            ),
        )
        full_text_spans = F.array(F.struct(F.lit(0), doc_length)).cast(_SPANS_TYPE)
        duplicate_spans = F.filter(full_text_spans, lambda span: span["end"] >= window)
        return joined.withColumn(
            "removed_spans", F.coalesce("removed_spans", duplicate_spans)
        )

    def _store(self, shards: DataFrame) -> None:
        self._shards = self._scratch.keep(shards)
        self.positions = self._shards.agg(F.sum("positions")).first()[0] or 0


def _compute_replies(shards: DataFrame, shuffle_round: ShuffleRound) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(batch["shard"], batch["packed"]):
                key_ranges, columns = shuffle_round.ask(Passages.unpack(packed))
                starts = np.flatnonzero(run_starts(key_ranges))
                runs = byte_strings(
                    np.column_stack(columns), np.append(starts, len(key_ranges))
                ).cast(pa.binary())
                routing_keys = {
                    "shard": pa.repeat(shard, len(runs)),
                    "key_range": key_ranges[starts].astype(np.int64),
                }
                yield pa.record_batch(
                    {
                        **routing_keys,
                        "width": pa.repeat(len(columns), len(runs)),
                        "run": runs,
                    }
                )

    def handle_requests(runs: pa.Table) -> pa.Table:
        data, bounds = text_bytes(runs["run"].combine_chunks())
        width = runs["width"][0].as_py()
        columns = list(data.view(np.uint64).reshape(-1, width).T.copy())
        replies = byte_strings(
            shuffle_round.answer(runs["key_range"][0].as_py(), columns),
            bounds // (8 * width),
        )
        return runs.select(["shard", "key_range"]).append_column(
            "run", replies.cast(pa.binary())
        )

    requests = shards.mapInArrow(
        emit_requests, "shard long, key_range long, width long, run binary"
    )
    return requests.groupBy("key_range").applyInArrow(
        handle_requests, "shard long, key_range long, run binary"
    )


def _apply_replies(
    shards: DataFrame, replies: DataFrame, shuffle_round: ShuffleRound
) -> DataFrame:
    def update_shard(shard: pa.Table, runs: pa.Table) -> pa.Table:
        sorted_replies, _ = text_bytes(
            runs.sort_by("key_range")["run"].combine_chunks()
        )
        remaining = shuffle_round.apply(
            Passages.unpack(shard["packed"][0]), sorted_replies
        )
        return pa.table({**remaining.as_row(), "shard": shard["shard"]})

    return (
        shards.groupBy("shard")
        .cogroup(replies.groupBy("shard"))
        .applyInArrow(update_shard, shards.schema)
    )


def hash_to_key_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map uniformly distributed 64-bit hashes to key range ids."""
    return (hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)


def is_duplicate_across_shards(columns: list[np.ndarray]) -> np.ndarray:
    """Flag keys that were also sent by another shard."""
    groups = Groups(*columns)
    return (groups.sizes > 1)[groups.of_row]


def has_earlier_owner(columns: list[np.ndarray]) -> np.ndarray:
    """Flag keys that occur in an earlier document in another shard. The last column holds the `doc_key`."""
    groups = Groups(*columns[:-1])
    doc_keys = columns[-1].view(np.int64)
    return groups.least(doc_keys)[groups.of_row] < doc_keys


def is_later_occurrence(
    groups: Groups, doc_keys: np.ndarray, replies: np.ndarray
) -> np.ndarray:
    """Flag rows whose key occurs in an earlier document, in this shard or per the `has_earlier_owner` replies."""
    group_ids = groups.of_row
    return replies.view(bool)[group_ids] | (
        groups.least(doc_keys)[group_ids] < doc_keys
    )
