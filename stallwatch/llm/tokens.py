"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stallwatch.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    flatten_lists,
    ragged_range,
    slice_by_budget,
)
from stallwatch.llm.tables import named, repartition_if_small, sanitize_utf8

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 4 * 2**20
_REMEMBERED_WORDS = 1_000_000
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_TRAILING_PUNCTUATION = ("", ".", ",", ";", ":", "!", "?")
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LATIN_LETTERS}]{{1,40}})([{''.join(_TRAILING_PUNCTUATION)}]?)"
)
# Probe inputs that check whether each of the two fast paths is valid for a given tokenizer.
_WHITESPACE_PROBE = "  It's a\ttest,  of 12\r\n\nkinds\x0bof\x0c \u0301spacing .\n"
_SPELLING_PROBE = [
    f"{word}{punctuation}"
    for letter in _LATIN_LETTERS
    for word in (letter, f"a{letter}{letter}Z{letter}")
    for punctuation in _TRAILING_PUNCTUATION
]


class Encoder:
    """Produces the same ids as a tokenizer, using two fast paths when probes show they are valid.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Most
    words in a corpus recur, so their ids are cached. An uncached word of Latin letters can also be
    passed directly to the tokenizer's model, bypassing the slower normalization and
    pre-tokenization steps. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self._spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        self._stop_ids = {
            punctuation: self._encode_text(punctuation)
            for punctuation in _TRAILING_PUNCTUATION
        }

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            id_ for word in _WHITESPACE_PROBE.split() for id_ in self._encode_text(word)
        ]
        self._drops_spacing = per_word_ids == self._encode_text(
            _WHITESPACE_PROBE
        ) and all(token.split() == [token] for token in added_tokens)
        fast_path_ids = list(self._encode_words(_SPELLING_PROBE, spell=True))
        self._spells_plainly = fast_path_ids == list(
            map(self._encode_text, _SPELLING_PROBE)
        ) and not any(map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of ``texts`` and each text's token count (0 for nulls)."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._drops_spacing:
            return flatten_lists(
                pa.array(map(self._encode_text, texts.to_pylist()), _ID_LIST_TYPE)
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, tokens_per_word = flatten_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, np.diff(
            lengths_to_offsets(tokens_per_word)[words.offsets.to_numpy()]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding any cache misses."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            self._encode_words(new_words.to_pylist(), self._spells_plainly),
            _ID_LIST_TYPE,
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: Sequence[str], spell: bool) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if match := spell and _PLAIN_WORD_PATTERN.fullmatch(word):
                tokens = tokenize(match[1].translate(self._spelling))
                yield [token.id for token in tokens] + self._stop_ids[match[2]]
            else:
                yield self._encode_text(word)

    def _spell(self, letter: str) -> str:
        """Normalize and pre-tokenize ``letter`` into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece
    containing ``end_id``. Every row is encoded, including those with a null or duplicate id; other
    columns are ignored. ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one id.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def get_encoder() -> Encoder:
        # Workers reuse a broadcast value across tasks, so storing the encoder in it also
        # preserves the word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(
                Tokenizer.from_str(tokenizer_bc.value["definition"])
            )
        return tokenizer_bc.value["encoder"]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_budget(byte_lengths(batch["text"]), _SLICE_BYTES):
                ids, token_counts = get_encoder().encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    ID_TYPE, copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    token_counts + 1,
                    max_length,
                )
                pa.default_memory_pool().release_unused()

    texts_df = docs.select(
        named(id_column).alias("doc_id"), sanitize_utf8(text_column).alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return repartition_if_small(texts_df).mapInArrow(tokenize_partition, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
    piece_indices = ragged_range(0, pieces_per_doc)
    lengths = np.minimum(
        max_length, token_counts[doc_indices] - piece_indices * max_length
    )
    offsets = pa.array(lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
