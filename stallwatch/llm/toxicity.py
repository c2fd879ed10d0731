"""Toxicity scoring with multiple-instance learning: sentence scores from document labels.

A sentence's toxicity probability is a logistic function of its words and their affixes.
A document is toxic if any sentence is, so its probability is the noisy-OR of its sentence
probabilities (Maron and Lozano-Perez, 1998; Viola, Platt and Zhang, 2006). Maximizing the
likelihood of the document labels under this model trains the sentence scores, which then identify
the offending sentences. A single toxic sentence is never diluted by a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from stallwatch.llm.batches import lengths_to_offsets, iter_text_chunks
from stallwatch.llm.tables import (
    named,
    repartition_if_small,
    sanitize_utf8,
    with_struct_fields,
)
from stallwatch.llm.training import (
    Adam,
    presample_by_label,
    sigmoid,
    collect_training_sample,
)
from stallwatch.llm.words import TokenizedTexts

_SCORE_SCHEMA = (
    "score double, offending array<struct<start bigint, length bigint, score double>>"
)
_IS_TERMINATOR_BYTE = np.isin(np.arange(256), list(b".!?"))
_IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Features use the high bits of a hash, leaving the low bits for the text's index within its chunk.
_SPARE_BITS = 21
_FILTER_BITS = 20
_INITIAL_BIAS = -7.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    Attributes:
        sample_documents: Maximum number of training documents, half toxic and half clean.
        sample_bytes: Maximum total text size of the training sample.
        candidates: Number of features to fit, taken from those most overrepresented in toxic
            documents.
        evidence: The log-likelihood ratio that some feature reaches by chance alone. Weights are
            penalized heavily for features below it, and barely at all for those far above it.
        dropout: Fraction of a toxic document's sentences masked at each step, so that the model
            learns every offending sentence rather than only the most obvious one.
    """

    sample_documents: int = 8000
    sample_bytes: int = 32 * 2**20
    candidates: int = 2000
    evidence: float = 5.0
    dropout: float = 0.5
    steps: int = 200
    learning_rate: float = 0.4
    seed: int = 42


class _Sentences:
    """A batch of texts split into sentences at newlines, or ``.!?`` followed by whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts)
        is_end = words.data == ord("\n")
        is_end[1:] |= _IS_TERMINATOR_BYTE.take(
            words.data[:-1]
        ) & _IS_WHITESPACE_BYTE.take(words.data[1:])
        ends = np.flatnonzero(is_end)
        words_before = np.searchsorted(words.starts, ends)
        word_counts = np.diff(words_before, prepend=0)
        self.starts = words.starts[(words_before - word_counts)[word_counts > 0]]
        self.ends = ends[word_counts > 0]
        self.of_word = np.repeat(
            np.arange(len(self.ends)), word_counts[word_counts > 0]
        )
        self.owners = np.searchsorted(words.bounds, self.starts, "right") - 1

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each occurrence of the sorted ``features``."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[features >> (64 - _SPARE_BITS - _FILTER_BITS)] = True
        sentence_indices, feature_indices = [], []
        for word_indices, hashes in self.words.features():
            is_candidate = prefilter.take(
                (hashes >> (64 - _FILTER_BITS)).view(np.int64)
            )
            candidates = hashes[is_candidate] >> _SPARE_BITS
            positions = np.searchsorted(features, candidates, "right") - 1
            is_match = features[positions] == candidates
            sentence_indices.append(self.of_word[word_indices[is_candidate][is_match]])
            feature_indices.append(positions[is_match])
        return np.concatenate(sentence_indices), np.concatenate(feature_indices)

    def features_once_per_text(self) -> np.ndarray:
        """Return all feature hashes, sorted and deduplicated within each text."""
        doc_indices = self.owners[self.of_word].astype(np.uint64)
        packed_keys = [
            hashes >> _SPARE_BITS << _SPARE_BITS | doc_indices[word_indices]
            for word_indices, hashes in self.words.features()
        ]
        return (
            np.unique(np.concatenate(packed_keys), return_counts=True)[0] >> _SPARE_BITS
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (log-odds when no feature matches)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return each text's noisy-OR score and its sentences that reach ``sentence_threshold``."""
        sentences = _Sentences(texts)
        sentence_indices, feature_indices = sentences.occurrences(self.features)
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[feature_indices], len(sentences.owners)
        )
        doc_hazards = np.bincount(sentences.owners, np.logaddexp(0, logits), len(texts))

        flagged = np.flatnonzero(sigmoid(logits) >= sentence_threshold)
        doc_indices = sentences.owners[flagged]
        char_offsets = lengths_to_offsets(sentences.words.data >> 6 != 0b10)
        starts = char_offsets[sentences.starts[flagged]]
        ends = char_offsets[sentences.ends[flagged]]
        spans = pa.StructArray.from_arrays(
            [
                starts - char_offsets[sentences.words.bounds[doc_indices]],
                ends - starts,
                sigmoid(logits[flagged]),
            ],
            ["start", "length", "score"],
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), spans
        )
        return pa.StructArray.from_arrays(
            [0.0 - np.expm1(-doc_hazards), offending], ["score", "offending"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of ``docs``, joined by id to the 0/1 ``labels``.

    The labels are sampled first and then broadcast, so the join does not shuffle the texts. Null
    labels and null ids are skipped, an id with both labels is treated as toxic, and texts are
    deduplicated. If there are no toxic examples, the model scores every text 0.
    """
    labels_df = (
        labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("lot", xxhash64("id", lit(settings.seed)))
    )
    presampled_df, num_classes = presample_by_label(
        labels_df, settings.sample_documents
    )
    texts_df = docs.select(
        named(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    examples_df = texts_df.join(
        broadcast(presampled_df.limit(2 * settings.sample_documents)), "id"
    )
    sample = collect_training_sample(
        examples_df, num_classes, settings.sample_documents, settings.sample_bytes
    )
    return train_noisy_or(sample["text"], sample["label"].to_numpy() == 1, settings)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1] and the ``offending`` sentences, replacing same-named columns.

    Each offending sentence has a zero-based ``start`` and a ``length``, both in code points, and
    its own score. A text that is null or has no words scores 0. Rows are scored independently and
    without truncation.
    """

    @arrow_udf(_SCORE_SCHEMA)
    def score_sentences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    model.score(chunk, sentence_threshold)
                    for chunk in iter_text_chunks(texts)
                ]
            )

    return with_struct_fields(
        repartition_if_small(docs),
        score_sentences(sanitize_utf8(text_column)),
        _SCORE_SCHEMA,
    )


def train_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit sparse, non-negative weights, so a word can raise a sentence's score but not lower it."""
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features = _select_features(texts, is_toxic, settings.candidates)
    doc_indices, sentence_indices, feature_indices = _index_occurrences(texts, features)
    l1_penalties = (
        settings.evidence
        / _compute_log_likelihood_ratios(
            is_toxic[doc_indices], sentence_indices, feature_indices, len(features)
        )
    ) ** 3
    rng = np.random.default_rng(settings.seed)
    weights = np.zeros(len(features))
    bias = np.array(_INITIAL_BIAS)
    optimizer = Adam({"weights": weights, "bias": bias})
    for step in range(settings.steps):
        keep_mask = ~is_toxic[doc_indices] | (
            rng.random(len(doc_indices)) >= settings.dropout
        )
        logits = bias + np.bincount(
            sentence_indices, weights[feature_indices], len(doc_indices)
        )
        hazards = np.logaddexp(0, logits)
        total_hazards, kept_hazards = (
            np.bincount(doc_indices, values, len(texts)).clip(1e-12, 500)
            for values in (hazards, hazards * keep_mask)
        )
        # Without dropout, this is the noisy-OR gradient. It is normalized over the full document,
        # so that masking the offending sentence does not shift its gradient onto the others.
        doc_grads = np.where(
            is_toxic, -kept_hazards / np.expm1(kept_hazards) / total_hazards, 1.0
        )
        logit_grads = doc_grads[doc_indices] * sigmoid(logits) * keep_mask
        weight_grads = (
            np.bincount(feature_indices, logit_grads[sentence_indices], len(features))
            + l1_penalties
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimizer.step(
            {"weights": weight_grads, "bias": logit_grads.sum()}, learning_rate
        )
        weights.clip(0, None, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias))


def _compute_log_likelihood_ratios(
    in_toxic_doc: np.ndarray,
    sentence_indices: np.ndarray,
    feature_indices: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return each feature's log-likelihood ratio against the base rate of toxic-text sentences."""
    toxic_counts, clean_counts = (
        np.bincount(feature_indices, mask[sentence_indices], num_features) + 1e-9
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    base_rate = (in_toxic_doc.sum() + 1) / (len(in_toxic_doc) + 2)
    llr = toxic_counts * np.log(toxic_rate / base_rate)
    llr += clean_counts * np.log(
        clean_counts / (toxic_counts + clean_counts) / (1 - base_rate)
    )
    return np.maximum(0.1, llr * (toxic_rate > base_rate))


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most significantly associated with toxic texts."""
    candidates = np.empty(0, np.uint64)
    toxic_counts = np.empty(0)
    for chunk in iter_text_chunks(texts.filter(is_toxic)):
        toxic_features = _Sentences(chunk).features_once_per_text()
        candidates, inverse = np.unique(
            np.concatenate([candidates, toxic_features]), return_inverse=True
        )
        toxic_counts = np.bincount(
            inverse, np.concatenate([toxic_counts, np.ones(len(toxic_features))])
        )
    candidates = candidates[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    clean_counts = np.zeros(len(candidates))
    for chunk in iter_text_chunks(texts.filter(~is_toxic)):
        clean_features = _Sentences(chunk).features_once_per_text()
        clean_counts += np.searchsorted(
            clean_features, candidates, "right"
        ) - np.searchsorted(clean_features, candidates)

    # Rank by z-score: the log rate ratio divided by its standard error.
    rate_ratios = (toxic_counts / (is_toxic.sum() + 1)) / (
        (clean_counts + 1) / ((~is_toxic).sum() + 1)
    )
    z_scores = np.log(rate_ratios) / np.sqrt(1 / toxic_counts + 1 / (clean_counts + 1))
    top_indices = np.argsort(-z_scores, kind="stable")[:max_features]
    return np.sort(candidates[top_indices[rate_ratios[top_indices] > 1.5]])


def _index_occurrences(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each sentence's document index, and each occurrence's sentence and feature index."""
    chunk_results = [np.empty((3, 0), np.int64)]
    doc_offset = sentence_offset = 0
    for chunk in iter_text_chunks(texts):
        sentences = _Sentences(chunk)
        sentence_indices, feature_indices = sentences.occurrences(features)
        chunk_results.append(
            (
                sentences.owners + doc_offset,
                sentence_indices + sentence_offset,
                feature_indices,
            )
        )
        doc_offset += len(chunk)
        sentence_offset += len(sentences.owners)
    return tuple(np.concatenate(column) for column in zip(*chunk_results, strict=True))
