"""Test sequence packing against a sequential reference implementation and by reconstructing the documents."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from featurewatch.llm import jobs, packing
from featurewatch.llm.bpe import id_array
from featurewatch.llm.packing_plan import plan_packing
from tests.llm.texts import generate_prose
from tests.support import assert_rows, rows


def reference_pack(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if paired_length := next(
            (n for n in large_lengths if n + bins[-1][0] <= capacity), None
        ):
            bins[-1].append(large_lengths.pop(large_lengths.index(paired_length)))
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def packed_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("capacity", [1, 2, 9, 10, 64, 1024])
def test_plan_matches_sequential_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = rng.choices(
            [rng.randint(1, rng.randint(1, capacity)) for _ in range(15)],
            k=rng.randrange(150),
        )
        placements = [
            (
                slot.first_sequence + n // slot.per_sequence,
                slot.first_offset + n % slot.per_sequence * slot[0],
                slot[0],
            )
            for slot in plan_packing(Counter(lengths), capacity)
            for n in range(slot.end_rank - slot.first_rank)
        ]
        assert packed_sequence_lengths(placements) == reference_pack(lengths, capacity)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_sharded_ranking_handles_skewed_lengths_and_duplicate_rows(
    table, many_tasks, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_SHARD_PIECES", 20)
    lengths = [7] * 300 + list(range(1, 31)) * 5
    data = [(length, index % 40, None, -1) for index, length in enumerate(lengths)]
    pieces_df = table("length int, rank int, row int, offset int", data)
    packed_df = packing.pack_pieces(pieces_df, 30)
    assert packed_sequence_lengths(
        rows(packed_df, "sequence_id", "offset", "length")
    ) == reference_pack(lengths, 30)
    assert rows(packed_df, "length", "rank", "row") == rows(pieces_df.drop("offset"))


def test_documents_can_be_reconstructed_from_packed_sequences(table, codec, tokenizer):
    texts = dict(
        enumerate(
            [
                None,
                "",
                " a" * 15,
                " a" * 16,
                " a" * 31,
                "twin",
                "twin",
                generate_prose(1, 20_000),
            ]
        )
    ) | {None: "x"}
    df = table("doc_id long, text string", texts.items()).withColumns(
        {"ids": lit(1), "piece": lit("clash")}
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(packing.chunk_documents(df, codec, 2, 16), 16)
    )
    pieces_by_doc = defaultdict(dict)
    for ids, pieces in sequences_df.select(id_array(col("ids")), "pieces").collect():
        assert len(ids) <= 16
        for piece in pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in texts.items():
        pieces = [
            pieces_by_doc[doc_id][index] for index in range(len(pieces_by_doc[doc_id]))
        ]
        assert [token_id for piece in pieces for token_id in piece] == [
            *tokenizer.encode(text or "").ids,
            2,
        ]
        assert pieces[0] and all(len(piece) == 16 for piece in pieces[1:])


def test_handles_empty_input_and_rejects_invalid_lengths(docs, table):
    assert rows(jobs.build_packed_layout(docs([]))) == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            packing.pack_pieces(table("length int", [(5,), (length,)]), 10)


def test_packed_layout_job_matches_reference_and_is_near_optimal(
    spark, data_dir, corpus, tokenizer
):
    expected = []
    for doc_id, text in corpus.items():
        ids = [*tokenizer.encode(text or "").ids, 2]
        for index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            piece = ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, index, end - len(piece), len(piece), checksum))
    layout_df = jobs.packed_layout(spark, data_dir)
    assert_rows(layout_df.drop("sequence_id", "offset"), expected)
    lengths = packed_sequence_lengths(
        rows(layout_df, "sequence_id", "offset", "length")
    )
    assert max(lengths) <= 1024 and len(lengths) <= 1.02 * math.ceil(
        sum(lengths) / 1024
    )
