"""Training utilities shared by the small classifiers: bounded sampling and an optimizer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    xxhash64,
)

from stallwatch.cluster.workspace import materialize, create_local_dataframe

MAX_CLASSES = 1000
# Oversample so that sampling variance rarely leaves a class below its quota.
_OVERSAMPLING_FACTOR = 1.25


def presample_by_label(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return a class-balanced sample of slightly over ``max_rows`` rows, and the class count.

    ``df`` must have a non-null ``label`` and a ``lot`` column, a 64-bit hash that determines which
    rows are sampled, so the sample does not depend on partitioning.
    """
    class_counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can learn at most {MAX_CLASSES} labels.")
    if not class_counts:
        return df, 0
    fractions = [
        (label, _OVERSAMPLING_FACTOR * max_rows / len(class_counts) / count)
        for label, count in class_counts
    ]
    fraction_col = create_map(*(lit(item) for entry in fractions for item in entry))[
        col("label")
    ]
    return df.filter(F.abs(col("lot") / 2.0**63) <= fraction_col), len(class_counts)


def collect_training_sample(
    presampled_df: DataFrame, num_classes: int, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect ``text`` and ``label`` from presampled rows, up to ``max_rows`` and ``max_bytes``.

    Both limits are split equally across classes. Texts are deduplicated and never truncated; any
    that are null or larger than a quarter of their class's byte budget are skipped.
    """
    rows_per_class, bytes_per_class = (
        max(1, limit // max(1, num_classes)) for limit in (max_rows, max_bytes)
    )
    texts_df = materialize(
        presampled_df.filter(octet_length("text") <= bytes_per_class // 4)
        .groupBy("label", "text")
        .agg(xxhash64(F.min("lot"), "label", "text").alias("lot"))
    )
    # Select rows using only their sizes, so the text collected never exceeds the byte budget.
    sizes_df = texts_df.select(
        "label", "lot", octet_length("text").alias("size")
    ).limit(4 * max_rows)
    used_rows = Counter()
    used_bytes = Counter()
    selected_keys = []
    for label, sample_key, size in sorted(sizes_df.collect()):
        used_rows[label] += 1
        used_bytes[label] += size
        if used_rows[label] <= rows_per_class and used_bytes[label] <= bytes_per_class:
            selected_keys.append([sample_key])
    keys_df = broadcast(
        create_local_dataframe(presampled_df.sparkSession, selected_keys, "lot bigint")
    )
    sample = texts_df.join(keys_df, "lot", "semi").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "label")}
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Mapping[object, np.ndarray]) -> None:
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(
        self, gradients: Mapping[object, np.ndarray], learning_rate: float
    ) -> None:
        """Apply one update step to each parameter in ``gradients``."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            self._parameters[name][...] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
