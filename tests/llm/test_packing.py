"""Test tokenization against the reference tokenizer, and bin packing invariants and bounds."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm import tokens
from stallwatch.llm.bin_search import best_fit_decreasing, improve_by_local_search
from stallwatch.llm.packing import PackingSettings, assemble_sequences, pack_pieces
from stallwatch.llm.queries import TOKENIZER_FILE, packing_manifest
from tests.llm import corpora


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )


def test_packs_every_token_exactly_once(spark, tokenizer_dir):
    rows = corpora.make_clean_documents(150) + corpora.make_edge_case_documents()
    rows += [(1, "a " * count, None, None) for count in (4095, 4096)]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected[doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids)] += 1

    packed_rows = packing_manifest(corpora.documents(spark, rows)).collect()

    assert Counter(row[:5] for row in packed_rows) == expected
    sequence_lengths = assert_contiguous_packing(packed_rows, 4096)
    assert len(sequence_lengths) == math.ceil(sequence_lengths.total() / 4096)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 200)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = tokens.Encoder(Tokenizer.from_file(str(tokenizer_dir / name)))
    edge_case_fragments = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\xa0'stA.,1éÉßΣİ́", "<|endoftext|>", "'ll"]
    )
    texts = st.none() | st.text() | st.lists(edge_case_fragments).map("".join)

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(texts, min_size=1))
    def assert_matches_tokenizer(batch):
        ids, counts = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
        ] == expected

    assert_matches_tokenizer()


def test_sequences_concatenate_token_ids_of_their_pieces(spark, tokenizer_dir):
    docs_df = corpora.documents(spark, corpora.make_clean_documents(12))
    pieces_df = tokens.tokenize_pieces(
        docs_df, str(tokenizer_dir / TOKENIZER_FILE), 7, max_length=256
    )
    ids_by_piece = {(row.doc_id, row.piece): row.ids for row in pieces_df.collect()}
    packed_df = pack_pieces(
        corpora.with_conflicting_columns(pieces_df), PackingSettings(capacity=256)
    )
    for row in assemble_sequences(packed_df).collect():
        assert row.ids == b"".join(
            ids_by_piece.pop((entry.doc_id, entry.piece)) for entry in row.pieces
        )
        assert len(row.ids) == 4 * row.length
    assert not ids_by_piece


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bin_ids = best_fit_decreasing(lengths, 10)
    assert len(set(initial_bin_ids)) == 3
    assert len(set(improve_by_local_search(lengths, initial_bin_ids, 10))) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25), st.booleans())
def test_local_search_reaches_local_optimum(lengths, from_singletons):
    lengths = np.array(lengths)
    initial_bin_ids = (
        np.arange(len(lengths)) if from_singletons else best_fit_decreasing(lengths, 30)
    )
    bin_ids = improve_by_local_search(lengths, initial_bin_ids, 30)
    bins = [lengths[bin_ids == bin_id].tolist() for bin_id in set(bin_ids)]
    assert max(map(sum, bins)) <= 30
    for first, second in combinations(bins, 2):
        for num_from_first, num_from_second in [(1, 0), (0, 1), (1, 1), (2, 1), (1, 2)]:
            deltas = {
                sum(b) - sum(a)
                for a in combinations(first, num_from_first)
                for b in combinations(second, num_from_second)
            }
            max_loads = (
                max(sum(first) + delta, sum(second) - delta) for delta in deltas
            )
            assert not any(
                max(sum(first), sum(second)) < load <= 30 for load in max_loads
            )


def test_sorted_input_across_many_pools_packs_near_lower_bound(spark):
    lengths = np.sort(np.random.default_rng(1).integers(5, 70, 3000)).tolist()
    packed_rows = pack_pieces(
        make_pieces_df(spark, lengths), PackingSettings(100, pool_pieces=100)
    ).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(3000))
    assert (
        len(assert_contiguous_packing(packed_rows, 100)) <= 1.005 * sum(lengths) / 100
    )


def test_equal_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_rows = pack_pieces(
        make_pieces_df(spark, [6] * 50), PackingSettings(10, pool_pieces=8)
    ).collect()
    assert len(assert_contiguous_packing(packed_rows, 10)) == 50


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_pieces_df(spark, [5, None, 0, 11]), PackingSettings(capacity=10)
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert packing_manifest(corpora.documents(spark, []), str(tokenizer_dir)).isEmpty()
