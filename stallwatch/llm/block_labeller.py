"""A recurrent network that classifies each block of a page as main content or boilerplate.

Each block is encoded from its hashed tag path, its hashed words and a few layout features. A
bidirectional LSTM runs over all blocks of a page, so each prediction has full-page context (after
Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from stallwatch.llm.batches import lengths_to_offsets, ragged_range
from stallwatch.llm.html_blocks import OTHER_NAME, Block, Element
from stallwatch.llm.html_examples import UNLABELLED
from stallwatch.llm.lstm import LstmPass, init_lstm_weights
from stallwatch.llm.training import Adam, sigmoid
from stallwatch.llm.words import TokenizedTexts

_PATH_BUCKETS = 2**13
_WORD_BUCKETS = 64
_NUM_LAYOUT_FEATURES = 12


@dataclass(frozen=True)
class LabellerSettings:
    """Model and training hyperparameters.

    Attributes:
        sample_pages: Maximum number of crawled pages in the training sample.
        sample_bytes: Maximum total size of the sampled HTML.
        layouts: Number of synthetic pages with random layouts to generate from the sampled text.
        stretch_blocks: Longer pages are randomly cropped to this many blocks during training.
            Inference always uses whole pages.
    """

    width: int = 32
    units: int = 24
    sample_pages: int = 300
    sample_bytes: int = 16 * 2**20
    layouts: int = 2400
    steps: int = 600
    batch_pages: int = 32
    stretch_blocks: int = 96
    learning_rate: float = 0.015
    seed: int = 42


class BlockFeatures(NamedTuple):
    """Model input for a batch of pages. Blocks with the same tag path share its tokens."""

    page_lengths: np.ndarray
    dense: np.ndarray
    paths: np.ndarray
    path_tokens: np.ndarray
    path_lengths: np.ndarray


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier and its trained weights."""

    weights: Mapping[str, np.ndarray]

    def probabilities(self, features: BlockFeatures) -> np.ndarray:
        """Return the probability that each block is part of its page's main content."""
        return self._forward(features)[0]

    def gradients(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, masking unlabelled blocks."""
        probs, hidden, lstm = self._forward(features)
        d_logits = ((probs - labels) * (labels != UNLABELLED) / len(labels)).astype(
            probs.dtype
        )
        width = len(self.weights["input_bias"])
        d_hidden = np.outer(d_logits, self.weights["output"])
        d_inputs, gradients = lstm.backward(d_hidden[:, width:])
        d_preactivation = (d_inputs + d_hidden[:, :width]) * (
            1 - hidden[:, :width] ** 2
        )

        d_paths = _scatter_add_rows(
            d_preactivation, features.paths, len(features.path_lengths)
        )
        d_tokens = d_paths.repeat(features.path_lengths, axis=0)
        return gradients | {
            "paths": _scatter_add_rows(d_tokens, features.path_tokens, _PATH_BUCKETS),
            "dense": features.dense.T @ d_preactivation,
            "input_bias": d_preactivation.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(),
        }

    def _forward(
        self, features: BlockFeatures
    ) -> tuple[np.ndarray, np.ndarray, LstmPass]:
        weights = self.weights
        token_embeddings = weights["paths"][features.path_tokens]
        path_embeddings = np.add.reduceat(
            token_embeddings, lengths_to_offsets(features.path_lengths)[:-1]
        )
        inputs = np.tanh(
            path_embeddings[features.paths]
            + features.dense @ weights["dense"]
            + weights["input_bias"]
        )
        lstm = LstmPass(weights, inputs, features.page_lengths)
        hidden = np.hstack([inputs, lstm.outputs])
        return (
            sigmoid(hidden @ weights["output"] + weights["output_bias"]),
            hidden,
            lstm,
        )


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> BlockFeatures:
    """Build the model input for the blocks of ``pages``."""
    blocks = [block for page in pages for block in page]
    path_to_id: dict[tuple, int] = {}
    path_ids = [
        path_to_id.setdefault((b.element.path, b.element.marks), len(path_to_id))
        for b in blocks
    ]
    tokens_by_path = [_hash_path_tokens(*path) for path in path_to_id]

    words = TokenizedTexts(pa.array([block.text for block in blocks], pa.string()))
    word_counts = np.diff(np.searchsorted(words.starts, words.bounds))
    flat_indices = np.arange(len(blocks)).repeat(word_counts) * _WORD_BUCKETS
    flat_indices += (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    layout = np.array(
        [row for page in pages for row in _compute_layout_features(page)]
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    dense = [
        bag_of_words / (word_counts[:, None] + 4),
        np.log1p(word_counts)[:, None] / 2 - 1,
        layout,
    ]
    return BlockFeatures(
        np.array([len(page) for page in pages], np.int64),
        np.hstack(dense, dtype=np.float32),
        np.array(path_ids, np.int64),
        np.array([token for tokens in tokens_by_path for token in tokens], np.int64),
        np.array([len(tokens) for tokens in tokens_by_path], np.int64),
    )


def train_labeller(
    examples: Sequence[tuple[Sequence[Block], Sequence[int]]],
    settings: LabellerSettings,
) -> BlockLabeller:
    """Train the model on pages whose blocks are labelled 0, 1 or ``UNLABELLED``."""
    rng = np.random.default_rng(settings.seed)
    features = featurize_blocks([blocks for blocks, _ in examples])
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    weights = init_lstm_weights(settings.width, settings.units, rng) | {
        # Zero-initialise so that tags and names unseen in training have no effect.
        "paths": np.zeros((_PATH_BUCKETS, settings.width)),
        "dense": rng.normal(0, 0.2, (features.dense.shape[1], settings.width)),
        "input_bias": np.zeros(settings.width),
        "output": rng.normal(0, 0.1, settings.width + 2 * settings.units),
        "output_bias": np.zeros(()),
    }
    model = BlockLabeller(
        {name: values.astype(np.float32) for name, values in weights.items()}
    )
    optimiser = Adam(model.weights)
    # Freeze rare tokens: they don't generalise and would only let the model memorise their pages.
    frequent_token_mask = _count_pages_per_token(features)[:, None] > 2
    for step in range(settings.steps):
        batch, block_indices = _sample_batch(features, settings, rng)
        gradients = model.gradients(batch, labels[block_indices])
        gradients["paths"] *= frequent_token_mask
        optimiser.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return model


def _sample_batch(
    features: BlockFeatures, settings: LabellerSettings, rng: np.random.Generator
) -> tuple[BlockFeatures, np.ndarray]:
    """Sample random crops of random pages and return their features and block indices.

    Word features are dropped for about half of the blocks so that the model learns to use layout.
    """
    page_indices = rng.choice(
        np.flatnonzero(features.page_lengths), settings.batch_pages
    )
    lengths = np.minimum(features.page_lengths[page_indices], settings.stretch_blocks)
    crop_starts = rng.integers(features.page_lengths[page_indices] - lengths + 1)
    block_indices = ragged_range(
        lengths_to_offsets(features.page_lengths)[page_indices] + crop_starts, lengths
    )
    dense = features.dense[block_indices]
    dense[rng.random(len(block_indices)) < 0.5, :_WORD_BUCKETS] = 0
    unique_paths, path_ids = np.unique(
        features.paths[block_indices], return_inverse=True
    )
    batch = BlockFeatures(
        lengths,
        dense,
        path_ids,
        _gather_path_tokens(features, unique_paths),
        features.path_lengths[unique_paths],
    )
    return batch, block_indices


def _gather_path_tokens(features: BlockFeatures, path_ids: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(features.path_lengths)[path_ids]
    return features.path_tokens[ragged_range(starts, features.path_lengths[path_ids])]


def _count_pages_per_token(features: BlockFeatures) -> np.ndarray:
    page_indices = np.arange(len(features.page_lengths)).repeat(features.page_lengths)
    page_token_keys = (
        page_indices.repeat(features.path_lengths[features.paths]) * _PATH_BUCKETS
    )
    page_token_keys += _gather_path_tokens(features, features.paths)
    return np.bincount(
        np.unique(page_token_keys) % _PATH_BUCKETS, minlength=_PATH_BUCKETS
    )


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into a matrix with ``num_rows`` rows."""
    width = rows.shape[1]
    flat_indices = (indices[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), num_rows * width)
        .reshape(num_rows, width)
        .astype(rows.dtype)
    )


def _hash_path_tokens(path: tuple[tuple[str, str], ...], marks: str) -> list[int]:
    tokens = {
        f"leaf {path[0][0]}",
        f"marks {marks.replace(OTHER_NAME, '')}",
        f"innermost {marks[-1:]}",
        *(f"mark {mark}" for mark in marks),
        *(f"tag {tag}" for tag, _ in path),
        *(f"name {word}" for _, names in path for word in names.split()),
    }
    return sorted(crc32(token.encode()) % _PATH_BUCKETS for token in tokens)


def _compute_layout_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute each block's link density, text share (own and of related blocks) and nesting."""
    ancestors = [
        (b.element.parent, b.element.parent and b.element.parent.parent) for b in page
    ]
    non_link_chars = [len(block.text) * (1 - block.link_share) for block in page]
    chars_by_parent: Counter[Element | None] = Counter()
    chars_by_grandparent: Counter[Element | None] = Counter()
    chars_by_path: Counter[tuple] = Counter()
    for block, (parent, grandparent), chars in zip(
        page, ancestors, non_link_chars, strict=True
    ):
        chars_by_path[block.element.path] += chars
        chars_by_parent[parent] += chars
        chars_by_grandparent[grandparent] += chars
    h1_parents = {block.element.parent for block in page if block.element.tag == "h1"}

    total_chars, rows = sum(non_link_chars) + 1, []
    prev_ancestors, prev_depth = (None, None), 0
    for block, (parent, grandparent), chars in zip(
        page, ancestors, non_link_chars, strict=True
    ):
        rows.append(
            (
                block.link_share,
                block.text[-1] in ".!?",
                chars / total_chars,
                chars_by_path[block.element.path] / total_chars,
                chars_by_parent[parent] / total_chars,
                chars_by_parent[grandparent] / total_chars,
                chars_by_grandparent[grandparent] / total_chars,
                parent in h1_parents,
                grandparent in h1_parents,
                parent is prev_ancestors[0],
                grandparent is prev_ancestors[1],
                max(-1, min(1, (block.element.depth - prev_depth) / 3)),
            )
        )
        prev_ancestors = (parent, grandparent)
        prev_depth = block.element.depth
    return rows
