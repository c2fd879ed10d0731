"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallwatch.llm.batches import splitmix64_mix, flatten_texts

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 12)
_SUFFIX_LENGTHS = (4, 6)
# CJK full stop, exclamation mark and question mark, which are not followed by a space.
_FULLWIDTH_TERMINATOR_PATTERN = "[。！？]"
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words. A null text has no words.

    Attributes:
        data: The concatenated bytes of the texts, each terminated by a line feed. Every non-ASCII
            punctuation code point is replaced by one whitespace character.
        bounds: The start offset of each text in ``data``, plus the end offset of the last.
        starts: The start offset of each word.
        lengths: The length of each word in bytes.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        normalized = pc.replace_substring_regex(
            normalized, _FULLWIDTH_TERMINATOR_PATTERN, "\n"
        )
        normalized = pc.replace_substring_regex(
            normalized, _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        self.data, self.bounds = flatten_texts(
            pc.binary_join_element_wise(normalized, "", "\n")
        )
        boundaries = np.flatnonzero(
            np.diff(_IS_WORD_BYTE.take(self.data), prepend=False)
        )
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        # Sliding-window view of the eight bytes at each offset as a little-endian uint64.
        self._octets = np.ndarray(
            len(self.data) + 8, "<u8", np.pad(self.data, (0, 16)), strides=1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, from its length and its first and last eight bytes."""
        num_bytes = np.minimum(self.lengths, 8)
        head = self._read(self.starts, num_bytes)
        tail = self._read(self.starts + self.lengths - num_bytes, num_bytes)
        return splitmix64_mix(
            splitmix64_mix(head) + (tail ^ self.lengths.astype(np.uint64))
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and 64-bit hashes for whole words, then for each affix length."""
        yield np.arange(len(self.starts)), self.hashes()
        for length in _PREFIX_LENGTHS:
            word_indices = np.flatnonzero(self.lengths >= length)
            prefixes = self._read(self.starts[word_indices], min(length, 8))
            if length > 8:
                prefixes = splitmix64_mix(prefixes) - self._read(
                    self.starts[word_indices] + 8, length - 8
                )
            yield word_indices, splitmix64_mix(prefixes)
        for length in _SUFFIX_LENGTHS:
            word_indices = np.flatnonzero(self.lengths >= length)
            suffixes = self._read(
                self.starts[word_indices] + self.lengths[word_indices] - length, length
            )
            yield word_indices, splitmix64_mix(~suffixes)

    def _read(self, starts: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        return self._octets[starts] & _LOW_BYTE_MASKS[num_bytes]
