"""Extract the main text of web pages with a recurrent block labeller."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from stallwatch.llm.batches import iter_text_chunks
from stallwatch.llm.block_labeller import (
    BlockLabeller,
    LabellerSettings,
    featurize_blocks,
    train_labeller,
)
from stallwatch.llm.html_blocks import parse_blocks
from stallwatch.llm.html_examples import generate_synthetic_page, label_by_landmarks
from stallwatch.llm.tables import (
    named,
    repartition_if_small,
    sanitize_utf8,
    with_struct_fields,
)
from stallwatch.llm.training import presample_by_label, collect_training_sample

_TEXT_SCHEMA = "text string, n_blocks int, n_kept_blocks int"
# Fallback text for synthetic pages when the sample contains no text.
_PLACEHOLDER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def fit_block_labeller(
    pages: DataFrame,
    settings: LabellerSettings = LabellerSettings(),
    id_column: str = "page_id",
    html_column: str = "html",
) -> BlockLabeller:
    """Train a labeller on a bounded sample of unlabelled ``pages``. Ids are only used for sampling.

    Null pages are skipped and duplicates count once. If the table is empty, the model is still
    trained on synthetic pages.
    """
    keyed_df = pages.select(
        sanitize_utf8(html_column).alias("text"),
        lit(0).alias("label"),
        xxhash64(named(id_column), named(html_column), lit(settings.seed)).alias("lot"),
    )
    presampled_df, classes = presample_by_label(keyed_df, settings.sample_pages)
    sample = collect_training_sample(
        presampled_df, classes, settings.sample_pages, settings.sample_bytes
    )
    crawled_pages = [parse_blocks(html) for html in sample["text"].to_pylist()]
    words = [
        word for page in crawled_pages for block in page for word in block.text.split()
    ] or _PLACEHOLDER_WORDS
    rng = Random(settings.seed)
    synthetic_examples = [
        generate_synthetic_page(words, rng) for _ in range(settings.layouts)
    ]
    return train_labeller(
        [
            *((page, label_by_landmarks(page)) for page in crawled_pages),
            *synthetic_examples,
        ],
        settings,
    )


def extract_main_text(
    pages: DataFrame,
    model: BlockLabeller,
    separator: str = " ",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, ``n_blocks`` and ``n_kept_blocks``.

    The text consists of the blocks that ``model`` classifies as main content, joined by
    ``separator`` in document order. Character references are decoded and whitespace within a block
    is collapsed. A page that is null or has no main content yields an empty string. Each row is
    processed in full and independently. Existing columns with the same names are replaced.
    """

    @arrow_udf(_TEXT_SCHEMA)
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [
                    _extract_text_batch(chunk, model, separator)
                    for chunk in iter_text_chunks(batch)
                ]
            )

    return with_struct_fields(
        repartition_if_small(pages),
        extract_text(sanitize_utf8(html_column)),
        _TEXT_SCHEMA,
    )


def _extract_text_batch(
    html_batch: pa.Array, model: BlockLabeller, separator: str
) -> pa.StructArray:
    pages = [parse_blocks(html or "") for html in html_batch.to_pylist()]
    features = featurize_blocks(pages)
    content_masks = np.split(
        model.probabilities(features) >= 0.5, features.page_lengths.cumsum()[:-1]
    )
    content_texts = [
        [block.text for block in compress(*page_and_mask)]
        for page_and_mask in zip(pages, content_masks, strict=True)
    ]
    columns = {
        "text": pa.array(map(separator.join, content_texts), pa.string()),
        "n_blocks": pa.array(features.page_lengths, pa.int32()),
        "n_kept_blocks": pa.array(map(len, content_texts), pa.int32()),
    }
    return pa.record_batch(columns).to_struct_array()
