"""Test byte-level BPE against the tokenizers library."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from featurewatch.llm import batches, jobs
from featurewatch.llm.bpe import BytePairCodec, id_array
from tests.llm.texts import generate_prose
from tests.support import assert_rows, rows

EDGE_CASE_FRAGMENTS = [
    *"'st1a!é😀\n\t\x1c\x85\xa0　٣",
    " ",
    " ",
    "ll",
    "re",
    "<|endoftext|>",
    "<|",
    "x" * 50,
    "-" * 70,
]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_same_ids(codec, tokenizer, texts):
    expected = [
        packed(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec._encode_chunk(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_on_mixed_contractions_whitespace_and_added_tokens(
    codec, tokenizer
):
    rng = random.Random(1)
    assert_same_ids(
        codec,
        tokenizer,
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
            for _ in range(10_000)
        ],
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_encode_matches_reference_on_arbitrary_unicode(codec, tokenizer, texts):
    assert_same_ids(codec, tokenizer, texts)


def test_edge_case_and_long_texts_round_trip_exactly(
    docs, codec, tokenizer, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1000)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "\x00",
        "ab" * 30_000,
        " " * 5000 + "x",
        generate_prose(1, 200_000),
        "語" * 3000,
    ]
    encoded_df = docs(texts).coalesce(1).withColumn("ids", codec.encode(col("text")))
    result_df = encoded_df.select(
        "doc_id", id_array(col("ids")), codec.decode(col("ids"))
    )
    assert_rows(
        result_df,
        [
            (n, tokenizer.encode(text or "").ids, text or "")
            for n, text in enumerate(texts)
        ],
    )


def test_decode_matches_reference_on_malformed_and_unknown_ids(table, codec, tokenizer):
    rng = random.Random(2)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(52_000)]) for _ in range(8)]
        for _ in range(500)
    ]
    df = table("n int, ids binary", [(-1, None), *enumerate(map(packed, sequences))])
    expected = [
        (n, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(sequences)
    ]
    assert_rows(df.select("n", codec.decode(col("ids"))), [(-1, ""), *expected])


def test_empty_input_returns_no_rows(docs, codec):
    assert rows(docs([]).select(codec.decode(codec.encode(col("text"))))) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_bpe_round_trip_job_matches_reference(spark, data_dir, corpus, tokenizer):
    def compute_count_and_digests(text):
        ids = tokenizer.encode(text).ids
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        jobs.bpe_round_trip(spark, data_dir),
        [(n, *compute_count_and_digests(text or "")) for n, text in corpus.items()],
    )
