"""Turning documents into pieces of token ids, with a vocabulary file of the `tokenizers` library."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm.arrays import (
    lengths_to_offsets,
    byte_strings,
    chunk_slices,
    concat_ranges,
    text_bytes,
)
from threadmill.llm.documents import text_or_empty

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 700_000
_ENCODE_BATCH_SIZE = 32

_PUNCTUATION = ".,;:!?"
_VISIBLE, _LETTER, _STOP, _SPACE, _LINE_END, _LEADS_TWO, _LEADS_THREE = (
    1 << bit for bit in range(7)
)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(_PUNCTUATION.encode())] |= _STOP
_BYTE_CLASSES[list(b" \n")] = _SPACE, _LINE_END
# The lead bytes of U+00C0 to U+07FF and of U+4000 to U+FFFF. Neither range has white space.
_BYTE_CLASSES[0xC3:0xE0], _BYTE_CLASSES[0xE4:0xF0] = _LEADS_TWO, _LEADS_THREE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """`(doc_id, start, length, doc_tokens, ids)`: each row's ids and `end_id`, cut into full windows and a rest.

    `ids` holds little-endian unsigned 32-bit integers. A null or empty text is one piece of `end_id` alone. Every row
    is cut, so a repeated one is there as often as it was given. The vocabulary file is read only where the job is
    submitted.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one token, not {window}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_type = (
        WordEncoder if is_plain_byte_level(json.loads(definition)) else TextEncoder
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_type(definition)
        for batch in batches:
            for portion in chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, bounds = encoder.encode(batch["text"][portion])
                ids = np.insert(ids, bounds[1:], end_id)
                doc_tokens = np.diff(bounds) + 1
                counts = (doc_tokens + window - 1) // window
                rows = np.repeat(np.arange(len(counts)), counts)
                starts = concat_ranges(0 * counts, counts) * window
                lengths = np.minimum(doc_tokens[rows] - starts, window)
                pieces = byte_strings(ids, lengths_to_offsets(lengths)).cast(
                    pa.binary()
                )
                columns = [
                    batch["doc_id"][portion].take(rows),
                    starts,
                    lengths,
                    doc_tokens[rows],
                    pieces,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer is a plain byte-level one, which always starts a new token at a space after a word."""
    splitter = definition.get("pre_tokenizer") or {}
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    simple_additions = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(string.whitespace + _PUNCTUATION)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return plain and simple_additions and not definition.get("normalizer")


class TextEncoder:
    """Hands each text to the tokenizer whole."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds between the texts."""
        return self._ids(texts.to_pylist())

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A batch of one stays on the task's own core.
        each = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(each), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in each]
        )


class WordEncoder(TextEncoder):
    """Gets the same ids several times faster from a tokenizer that `splits_at_spaces`, by asking once per word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        cuts = _find_word_boundaries(data, bounds)
        words = byte_strings(data, cuts).dictionary_encode()
        ids, id_bounds = text_bytes(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_bounds[np.searchsorted(cuts, bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_new = np.equal(encoded, None)
        encoded[is_new] = self._encode_words(distinct.filter(is_new))
        self._known.update(zip(words[is_new], encoded[is_new]))
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """The packed ids of each word. Words share a call where the joint is one at which a text would be cut."""
        data, bounds = text_bytes(words)
        alone = ~_token_start_mask(data)[bounds]
        alone[::_ENCODE_BATCH_SIZE] = True
        ids, _ = self._ids(
            byte_strings(data, bounds[alone]).cast(pa.large_string()).to_pylist()
        )
        id_bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return byte_strings(ids, id_bounds).to_numpy(zero_copy_only=False)


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_cut = _token_start_mask(data)
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)


def _token_start_mask(data: np.ndarray) -> np.ndarray:
    """For each position and the end, whether a token surely starts there, whatever the rest of the text.

    That is so at a space or line end after a word, at a word after one such line end, and at a stop after a letter.
    """
    kinds = np.append(_BYTE_CLASSES.take(data), np.uint8(0))
    after_word = np.append(False, kinds[:-1] & _VISIBLE != 0)
    after_word[2:] |= kinds[:-2] & _LEADS_TWO != 0
    after_word[3:] |= kinds[:-3] & _LEADS_THREE != 0
    line_ends = after_word & (kinds & _LINE_END != 0)
    starts = line_ends | after_word & (kinds & _SPACE != 0)
    starts[1:] |= line_ends[:-1] & (
        kinds[1:] & (_VISIBLE | _LEADS_TWO | _LEADS_THREE) != 0
    )
    starts[1:] |= (kinds[:-1] & _LETTER != 0) & (kinds[1:] & _STOP != 0)
    return starts
