"""Language identification with a byte-level convolutional neural network.

Each text is lower-cased and split into fixed-length windows. Filters of several widths are
convolved over a window's one-hot encoded bytes and max-pooled, and a softmax layer converts the
pooled features to probabilities (following Kim, 2014, and Zhang, Zhao and LeCun, 2015). A text's
probabilities are the mean over all its windows, weighted by letter count, so its score reflects how
much of the text is in the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    char_length,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from stallwatch.llm.batches import ragged_range, flatten_texts, iter_text_chunks
from stallwatch.llm.tables import (
    named,
    repartition_if_small,
    sanitize_utf8,
    with_struct_fields,
)
from stallwatch.llm.training import Adam, presample_by_label, collect_training_sample

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_LETTER_PATTERN = r"\p{L}"
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_PADDING_BYTE = ord(" ")
# Small enough for a batch's filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 16


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        filters: Number of filters for each of the ``widths``. Increase this and ``steps`` when
            training on dozens of languages.
        sample_documents: Maximum number of training documents, split evenly across languages.
        excerpt_chars: Number of characters used from each training document, starting at a
            hash-based offset. Prediction always uses the full text.
    """

    widths: Sequence[int] = (2, 3, 4)
    filters: int = 24
    window_bytes: int = 128
    sample_documents: int = 8000
    excerpt_chars: int = 1024
    steps: int = 400
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification network.

    ``weights[width][offset, byte, filter]`` holds the convolution filters. ``"dense"`` and
    ``"bias"`` hold the softmax layer, with one column for each of ``languages``.
    """

    languages: Sequence[str]
    weights: Mapping[int | str, np.ndarray]
    settings: LanguageSettings

    def predict(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Yield the most likely language of each text and its probability, batch by batch."""
        tables = [
            _build_byte_pair_tables(self.weights[width])
            for width in self.settings.widths
        ]
        for texts in batches:
            chunk_probs = [
                self._probabilities(chunk, tables) for chunk in iter_text_chunks(texts)
            ]
            probs = np.concatenate([np.empty((0, len(self.languages))), *chunk_probs])
            # Prepend a zero column so argmax selects UNDETERMINED when all probabilities are 0.
            probs = np.column_stack([np.zeros(len(texts)), probs])
            predictions = pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            scores = np.minimum(1.0, probs.max(axis=1))
            yield pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[int | str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over labelled ``windows``."""
        pooled = [
            _max_pool_with_indices(self.weights[width], windows)
            for width in self.settings.widths
        ]
        features = np.maximum(0, np.hstack([max_values for max_values, _ in pooled]))
        grad_logits = self._softmax(features)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        gradients = {"dense": features.T @ grad_logits, "bias": grad_logits.sum(axis=0)}
        grad_pooled = np.hsplit(
            (grad_logits @ self.weights["dense"].T) * (features > 0), len(pooled)
        )
        for width, (_, max_indices), grad in zip(
            self.settings.widths, pooled, grad_pooled, strict=True
        ):
            gradients[width] = np.zeros_like(self.weights[width])
            for offset in range(width):
                input_bytes = np.take_along_axis(windows, max_indices + offset, axis=1)
                np.add.at(
                    gradients[width][offset],
                    (input_bytes, np.arange(grad.shape[1])),
                    grad,
                )
        return gradients

    def _probabilities(
        self, texts: pa.Array, tables: Sequence[list[np.ndarray]]
    ) -> np.ndarray:
        if not self.languages:
            return np.empty((len(texts), 0))
        windows, text_indices = split_into_windows(texts, self.settings)
        features = np.empty(
            (len(windows), len(tables), self.settings.filters), np.float32
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            byte_codes = np.ascontiguousarray(windows[batch_slice].T, np.intp)
            pair_codes = byte_codes[:-1] * 256 + byte_codes[1:]
            for i, width in enumerate(self.settings.widths):
                features[batch_slice, i] = _max_pool_from_tables(
                    tables[i], width, byte_codes, pair_codes
                )

        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1) + 1e-3
        window_probs = self._softmax(
            np.maximum(0, features.reshape(-1, len(self.weights["dense"])))
        )
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, text_indices, window_probs * letter_counts[:, None])
        return totals / np.maximum(1e-9, totals.sum(axis=1, keepdims=True))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights["dense"] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on a bounded sample of ``labelled_df``. IDs are used only for sampling.

    Rows with no label or no letters are ignored, and texts are deduplicated. If no usable rows
    remain, the model predicts every text as undetermined.
    """
    sample_hash = xxhash64(named(id_column), named(text_column), lit(settings.seed))
    text = sanitize_utf8(text_column)
    num_offsets = greatest(lit(1), char_length(text) - settings.excerpt_chars + 1)
    excerpt = substring(
        text, pmod(sample_hash, num_offsets).cast("int") + 1, settings.excerpt_chars
    )
    examples_df = labelled_df.filter(named(label_column).isNotNull()).select(
        when(excerpt.rlike(_LETTER_PATTERN), excerpt).alias("text"),
        named(label_column).cast("string").alias("label"),
        sample_hash.alias("lot"),
    )
    max_bytes = 16 * settings.excerpt_chars * settings.sample_documents
    presampled_df, languages = presample_by_label(
        examples_df, settings.sample_documents
    )
    sample = collect_training_sample(
        presampled_df, languages, settings.sample_documents, max_bytes
    )
    return train_network(sample["text"], sample["label"].to_pylist(), settings)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), replacing existing columns with those names.

    Texts that are null or contain no letters get ``und`` with score 0. Ties resolve to the language
    that sorts first. Each row is classified independently, using its full text.
    """
    return with_struct_fields(
        repartition_if_small(docs_df),
        _build_prediction_column(model, text_column),
        _PREDICTION_SCHEMA,
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``.

    If ``languages`` is given, the prediction must also be one of them. Rows are returned unchanged.
    """
    prediction = _build_prediction_column(model, text_column)
    allowed_languages = model.languages if languages is None else languages
    return docs_df.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def train_network(
    texts: pa.Array, labels: Sequence[str], settings: LanguageSettings
) -> LanguageModel:
    """Fit the network to windows of ``texts``, using class-balanced sampling across languages."""
    rng = np.random.default_rng(settings.seed)
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    shapes = {width: (width, 256, settings.filters) for width in settings.widths}
    shapes["dense"] = (len(settings.widths) * settings.filters, len(languages))
    shapes["bias"] = (len(languages),)
    weights = {
        name: rng.normal(0, 0.05, shape).astype("f4") for name, shape in shapes.items()
    }
    model = LanguageModel(languages.tolist(), weights, settings)
    if len(languages) < 2:
        return model

    windows, text_indices = split_into_windows(texts, settings)
    targets = label_ids[text_indices]
    letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1)
    sample_weights = letter_counts / np.bincount(targets, letter_counts)[targets]
    sample_shape = (settings.steps, settings.batch_windows)
    optimiser = Adam(weights)
    for step, batch_indices in enumerate(
        rng.choice(len(windows), sample_shape, p=sample_weights / sample_weights.sum())
    ):
        # Randomly truncate some windows to simulate short texts.
        lengths = rng.integers(8, 2 * settings.window_bytes, (len(batch_indices), 1))
        batch = np.where(
            np.arange(settings.window_bytes) < lengths,
            windows[batch_indices],
            _PADDING_BYTE,
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimiser.step(model.gradients(batch, targets[batch_indices]), learning_rate)
    return model


def split_into_windows(
    texts: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded windows covering all of ``texts``, and the text index of each window.

    Windows overlap just enough for every filter to be applied at every position.
    """
    data, offsets = flatten_texts(pc.utf8_lower(texts))
    window_size = settings.window_bytes
    stride = window_size - max(settings.widths) + 1
    window_counts = -(-np.diff(offsets) // stride)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + stride * ragged_range(0, window_counts)
    windows = sliding_window_view(np.pad(data, (0, window_size)), window_size)[starts]
    remaining_bytes = offsets[text_indices + 1] - starts
    is_partial = remaining_bytes < window_size
    windows[is_partial] = np.where(
        np.arange(window_size) < remaining_bytes[is_partial, None],
        windows[is_partial],
        _PADDING_BYTE,
    )
    return windows, text_indices


def _build_prediction_column(model: LanguageModel, text_column: str) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.predict(batches)

    text = sanitize_utf8(text_column)
    return predict_language(when(text.rlike(_LETTER_PATTERN), text))


def _max_pool_with_indices(
    filters: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation in each window, and its position."""
    num_positions = windows.shape[1] - len(filters) + 1
    activations = sum(
        weights.take(windows.T[i : i + num_positions], axis=0)
        for i, weights in enumerate(filters)
    )
    return activations.max(axis=0), activations.argmax(axis=0)


def _build_byte_pair_tables(filters: np.ndarray) -> list[np.ndarray]:
    """Precompute filter activations for every byte pair, halving the lookups per convolution."""
    weight_pairs = zip(filters[::2], filters[1::2], strict=False)
    tables = [
        (first[:, None] + second).reshape(256 * 256, -1)
        for first, second in weight_pairs
    ]
    return [*tables, *filters[2 * len(tables) :]]


def _max_pool_from_tables(
    tables: list[np.ndarray], width: int, byte_codes: np.ndarray, pair_codes: np.ndarray
) -> np.ndarray:
    """Compute the maxima of ``_max_pool_with_indices`` using byte-pair lookup tables.

    ``byte_codes`` and ``pair_codes`` are indexed by position first, then by window.
    """
    num_positions = len(byte_codes) - width + 1
    activations = None
    for offset, table in zip(range(0, width, 2), tables, strict=True):
        codes = pair_codes if offset + 1 < width else byte_codes
        term = table.take(codes[offset : offset + num_positions], axis=0, mode="clip")
        activations = (
            term if activations is None else np.add(activations, term, out=activations)
        )
    return activations.max(axis=0)
