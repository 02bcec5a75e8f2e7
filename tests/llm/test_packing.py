import random
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from medweave.llm.bin_packing import best_fit_decreasing, lower_bound
from medweave.llm.packing import pack_pieces, sequences
from medweave.llm.queries import packing_layout
from medweave.llm.tokens import BatchEncoder, default_tokenizer_file, tokenize_documents
from tests.llm.support import documents, random_text, with_colliding_columns
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000",
    "  ",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "中",
    "😀",
    "12",
    "!",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def encode_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_valid_sequences(placements, capacity):
    """Count the sequences in ``(sequence_id, offset, length)`` placements, asserting that none has gaps or overflows."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(
        default_tokenizer_file().replace("byte_bpe_50k.json", name)
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)
    ] + [random_text(1, 20_000)]
    for batch in (texts, [""], []):
        encoded = [
            ids.tolist()
            for ids in BatchEncoder(tokenizer).encode(pa.array(["skipped", *batch])[1:])
        ]
        assert encoded == [encode_token_ids(tokenizer, text)[:-1] for text in batch]


@given(st.lists(st.integers(1, 21), max_size=7), st.sampled_from([21, 24]))
@settings(deadline=None)
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        num_bins = remaining = 0
        for length in ordered_lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    length_array = np.array(lengths, np.int64)
    num_sequences = count_valid_sequences(
        zip(*best_fit_decreasing(length_array, capacity), lengths), capacity
    )
    optimum = min(map(count_next_fit_bins, permutations(lengths)))
    assert (
        sum(lengths) / capacity
        <= lower_bound(length_array, capacity)
        <= optimum
        <= num_sequences
    )


@pytest.mark.parametrize(
    "lengths, optimum", [([34] * 30, 15), ([51] * 10, 10), ([70] * 10 + [31] * 9, 13)]
)
def test_lower_bound_accounts_for_unavoidable_padding(lengths, optimum):
    assert lower_bound(np.array(lengths), 100) == optimum


def test_repacking_reduces_sequence_count_and_skips_provably_optimal_partitions(spark):
    rng = random.Random(4)
    pieces = spark.createDataFrame(
        [(rng.randint(1, 70),) for _ in range(1_500)], "length long"
    )
    packing = pack_pieces(pieces, capacity=100, partition_pieces=30)
    assert collect_sorted_rows(packing.pieces, "length") == collect_sorted_rows(pieces)
    initial_certificates = packing.certificates.filter("step = 0").collect()
    initial_count = sum(row.sequences for row in initial_certificates)
    assert (
        count_valid_sequences(
            collect_sorted_rows(packing.pieces, "sequence_id", "offset", "length"), 100
        )
        < initial_count
    )
    repackable_count = sum(
        row.sequences for row in initial_certificates if row.sequences > row.lower_bound
    )
    assert (
        0
        < sum(
            row.sequences for row in packing.certificates.filter("step = 1").collect()
        )
        <= repackable_count
        < initial_count
    )
    assert packing.certificates.filter("sequences < lower_bound").isEmpty()


def test_edge_case_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 15),
        (4, " a" * 16),
        (4, " a" * 16),
        (5, random_text(5, 9_000)),
    ]
    pieces = tokenize_documents(
        with_colliding_columns(documents(spark, rows)), max_length=16
    )
    packed = pack_pieces(with_colliding_columns(pieces), capacity=16).pieces
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in sequences(packed).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            ids_by_sequence[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.filter("key = 'extra'").collect()
    ]
    expected = []
    for doc_id, text in rows:
        ids = encode_token_ids(tokenizer, text)
        end_offsets = sorted(range(len(ids), 0, -16))
        expected += [
            (doc_id, n, max(end - 16, 0), ids[max(end - 16, 0) : end])
            for n, end in enumerate(end_offsets)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_data_is_packed_near_optimally_with_correct_checksums(spark, tokenizer):
    layout = packing_layout(spark, sample_dir("sf0.01"))
    expected = []
    for row in read_sample_rows("sf0.01", "documents"):
        ids = np.array(encode_token_ids(tokenizer, row["text"]), "<u4")
        pieces = np.split(ids, range(len(ids) % 2048 or 2048, len(ids), 2048))
        expected += [
            (row["doc_id"], n, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in enumerate(pieces)
        ]
    assert_rows_equal(layout.select("doc_id", "piece", "length", "ids_crc32"), expected)
    num_sequences = count_valid_sequences(
        collect_sorted_rows(layout, "sequence_id", "offset", "length"), 2048
    )
    assert (
        num_sequences <= 1.005 * sum(length for _, _, length, _ in expected) / 2048 + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert [
        df.count() for df in pack_pieces(tokenize_documents(documents(spark, [])))
    ] == [0, 0]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_null_or_out_of_range_piece_length(spark, length):
    with pytest.raises(SparkRuntimeException, match="between 1 and 2048"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"))
