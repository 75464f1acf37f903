"""Test chunking against the tokenizers library and sequence packing against reference best-fit decreasing."""

from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    crc32,
    create_documents_df,
    edge_case_rows,
    sort_rows,
    reference_token_ids,
)
from tests.support.compare import read_table, rows
from turnwire.llm import queries
from turnwire.llm.packing import chunk_documents, pack_sequences, assemble_sequences
from turnwire.llm.tokens import Vocabulary

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_pieces(corpus: list[tuple], capacity: int) -> list[tuple]:
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    pieces = []
    for doc_id, text, *_ in corpus:
        token_ids = reference_token_ids(vocabulary, text)
        ends = range(len(token_ids), 0, -capacity)[::-1]
        spans = enumerate(zip([0, *ends], ends))
        pieces += [
            (doc_id, piece, start, end - start, crc32(token_ids[start:end]))
            for piece, (start, end) in spans
        ]
    return sort_rows(pieces)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bins = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bins if load + length <= capacity), default=0)
        if best_load:
            bins.remove(best_load)
        bins.append(best_load + length)
    return sorted(bins)


def validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that no sequence has gaps or overlaps or exceeds capacity, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def items(spark, lengths: list[int | None]):
    df = spark.createDataFrame([(length,) for length in lengths], "length int")
    return df.selectExpr("*", "'mine' AS item", "'mine' AS bin", "'replaced' AS offset")


def test_single_block_matches_best_fit_decreasing(spark):
    lengths = Random(7).choices(range(1, 101), k=500)
    packed_df = pack_sequences(items(spark, lengths), 100)
    assert packed_df.columns == ["length", "item", "bin", "sequence_id", "offset"]
    assert validated_sequence_lengths(packed_df, 100) == best_fit_decreasing(
        lengths, 100
    )


def test_merging_underfull_bins_reclaims_space_wasted_by_small_blocks(spark):
    """Each of the forty blocks fills about a fifth of a bin."""
    lengths = Random(8).choices(range(1, 10), k=1600)
    sequence_lengths = validated_sequence_lengths(
        pack_sequences(items(spark, lengths), 1000, block_items=40, fan_in=4), 1000
    )
    assert sum(sequence_lengths) == sum(lengths) and len(sequence_lengths) <= 12


def test_length_sorted_input_packs_nearly_as_well_as_single_block(spark):
    lengths = sorted(Random(9).choices(range(1, 80), k=4000))
    sequence_lengths = validated_sequence_lengths(
        pack_sequences(items(spark, lengths), 100, block_items=500, fan_in=4), 100
    )
    assert sum(sequence_lengths) == sum(lengths) and len(
        sequence_lengths
    ) <= 1.02 * len(best_fit_decreasing(lengths, 100))


def test_unmergeable_bins_do_not_accumulate_at_merge_tree_root(spark, staged):
    assert (
        validated_sequence_lengths(
            pack_sequences(items(spark, [60] * 2000), 100, block_items=100, fan_in=3),
            100,
        )
        == [60] * 2000
    )
    assert (
        max(
            size
            for _, placements_df in staged[1:]
            for _, size in placements_df.groupBy("block").count().collect()
        )
        < 150
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 lengths"):
        pack_sequences(items(spark, [5, length]), 100)


@pytest.mark.parametrize(
    "corpus",
    [[], [*edge_case_rows(), (7, " a" * 511), (8, " a" * 512)]],
    ids=["empty", "odd"],
)
def test_sequences_contain_every_token_of_every_row(spark, corpus):
    packed_df = pack_sequences(
        chunk_documents(
            create_documents_df(spark, corpus),
            Vocabulary.load("byte_bpe_50k.json", end_id=0),
            512,
        ),
        512,
    )
    assert rows(packed_df, *PIECE_COLUMNS) == reference_pieces(corpus, 512)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(map(len, sequences.values())) == validated_sequence_lengths(
        packed_df, 512
    )
    for sequence_id, offset, length, checksum in rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert crc32(sequences[sequence_id][offset : offset + length]) == checksum


def test_query_wastes_less_than_one_percent_of_capacity(spark, samples):
    packed_df = queries.packed_pieces(spark, samples / "sf0.01")
    corpus = [
        tuple(row.values()) for row in read_table(samples / "sf0.01", "documents")
    ]
    assert rows(packed_df, *PIECE_COLUMNS) == reference_pieces(corpus, 2048)
    sequence_lengths = validated_sequence_lengths(packed_df, 2048)
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)
