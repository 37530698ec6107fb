import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfold.llm import packing
from reelfold.llm.bins import best_fit_decreasing, bin_count_lower_bound
from reelfold.llm.encoding import Encoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import make_docs_df, make_dirty_docs_df
from tests.support import make_df, rows

VOCABULARY = "word_bpe_49k.json"


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    placements = (
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    )
    candidates = {tuple(sorted(loads)) for loads in placements}
    return min(
        brute_force_min_bins(rest, capacity, loads)
        for loads in candidates
        if loads[-1] <= capacity
    )


def make_pieces_df(spark, lengths):
    pieces = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return make_df(spark, "doc_id long, piece int, length long", pieces)


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert [0, *accumulate(lengths)] == [*offsets, sum(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 20), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), 20), lengths)
    ) == sorted(bin_loads)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=21))
    assert (
        sum(lengths) / 20
        <= lower_bound
        <= brute_force_min_bins(lengths, 20)
        <= len(bin_loads)
    )


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 10, 5), ([70, 70, 35, 35, 35], 4)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert bin_count_lower_bound(np.bincount(lengths, minlength=101)) == bins


def test_exchanges_reduce_sequence_count_and_each_partition_reports_lower_bound(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([30, rng.randint(5, 100), rng.randint(20, 60)]) for _ in range(900)
    ]
    baseline_df, exchanged_df = (
        packing.pack_pieces(make_pieces_df(spark, lengths), 100, 60, n) for n in (0, 3)
    )
    assert rows(exchanged_df, "doc_id", "length") == list(enumerate(lengths))
    count = validate_and_count_sequences(exchanged_df, 100)
    single_partition_count = best_fit_decreasing(np.array(lengths), 100).max() + 1
    assert (
        count - single_partition_count
        < (validate_and_count_sequences(baseline_df, 100) - single_partition_count) / 2
    )
    partition_stats = set(
        rows(exchanged_df, "partition_id", "partition_sequences", "partition_bound")
    )
    assert sum(num_sequences for _, num_sequences, _ in partition_stats) == count
    assert all(
        0 < lower_bound <= num_sequences
        for _, num_sequences, lower_bound in partition_stats
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = {
        5: "a " * 15,
        -1: None,
        2: "",
        3: "a " * 16,
        4: "Élan, vital. " * 3000,
        6: "a " * 15,
    }
    encoder = Encoder(spark, resolve_tokenizer_path(VOCABULARY))
    pieces_df = packing.split_into_pieces(make_dirty_docs_df(spark, texts), encoder, 16)
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "1 offset", "2 row", "3 settled"), 16
    )
    expected = [
        (doc_id, start // 16, start, np.array(ids[start : start + 16], "<u4").tobytes())
        for doc_id, ids in sorted(brute_force.encode_texts(texts, VOCABULARY).items())
        for start in range(0, len(ids), 16)
    ]
    assert rows(packed_df, "doc_id", "piece", "start", "ids") == expected
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed_df, 16)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    assert packing.pack_pieces(
        packing.split_into_pieces(make_docs_df(spark, {}), encoder)
    ).isEmpty()


def test_packing_equal_lengths_is_independent_of_row_order(spark):
    pieces_df = make_pieces_df(spark, [3, 4, 5] * 30)
    shuffled_df = pieces_df.repartition(5, "doc_id")
    assert rows(packing.pack_pieces(pieces_df, 11)) == rows(
        packing.pack_pieces(shuffled_df, 11)
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 10"):
        packing.pack_pieces(make_pieces_df(spark, [5, length]), 10)
