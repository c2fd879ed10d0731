"""NumPy helpers for processing ragged Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``budget``; oversized items get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Yield ``texts`` in chunks of about ``chunk_bytes`` bytes, without splitting any text."""
    yield from (
        texts[chunk] for chunk in slice_by_budget(byte_lengths(texts) + 1, chunk_bytes)
    )
    # Python workers are reused across tasks and would otherwise hold this memory in later stages.
    pa.default_memory_pool().release_unused()


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of ``lists`` and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit ``values`` with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute time-major indices for iterating over concatenated sequences without padding.

    Returns the element indices ordered by timestep, with one row for the forward direction and one
    for the backward direction, and the offsets of the timesteps. Longer sequences come first within
    a timestep, so the active sequences are always a prefix of those in the previous timestep.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.bincount(lengths)[::-1].cumsum()[::-1][1:]
    sequence_ids = longest_first[ragged_range(0, batch_sizes)]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    offsets = lengths_to_offsets(lengths)
    indices = np.stack(
        [offsets[sequence_ids] + timesteps, offsets[sequence_ids + 1] - 1 - timesteps]
    )
    return indices, lengths_to_offsets(batch_sizes)
