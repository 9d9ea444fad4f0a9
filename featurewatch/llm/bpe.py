"""Byte-level BPE encoding and decoding of text columns, with the same token ids as the tokenizers library.

Encoding needs no shuffle, and merges run once per distinct word in a batch. Token ids are packed into one
binary value per row as little-endian unsigned 32-bit integers, so Spark can slice, concatenate and hash
them without unpacking, and a trainer can memory-map them directly.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

from featurewatch.llm.batches import (
    binary_array,
    flatten_bytes,
    map_chunks,
    offsets_from_lengths,
    concat_ranges,
)
from featurewatch.llm.merges import MergeTable
from featurewatch.llm.pretokenize import word_starts

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"


class BytePairCodec:
    """Encodes and decodes columns using a ``tokenizer.json`` file, by default the one in ``$TOKENIZER_DIR``.

    The file is read on the driver; executors do not need it. Its truncation, padding and post-processor
    are not applied. Text matching an added token, such as ``<|endoftext|>``, is encoded as that token.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]

        self._merges = MergeTable(
            {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.uint32,
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes.update(
            {token_id: content for content, token_id in self._added.items()}
        )
        # A trailing empty entry is the sentinel for all out-of-range token ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: Column) -> Column:
        """Encode each full text as packed token ids. Null and empty texts produce no tokens."""
        return map_chunks(text, self._encode_chunk, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode packed ids. Null becomes an empty string, invalid UTF-8 becomes U+FFFD; unknown ids are skipped."""
        return map_chunks(ids, self._decode_chunk, "string")

    def _encode_chunk(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        added_spans = self._find_added(data, text_offsets)
        is_word_start = word_starts(
            data, np.concatenate([text_offsets, added_spans.ravel()])
        )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = binary_array(data, word_offsets).dictionary_encode()
        word_bytes, offsets = flatten_bytes(words.dictionary)
        subword_ids = self._byte_ids[word_bytes]
        lengths = self._merges.merge_words(subword_ids, offsets)
        codes = words.indices.to_numpy()
        for (start, end), code in zip(
            added_spans, codes[np.searchsorted(word_offsets, added_spans[:, 0])]
        ):
            subword_ids[offsets[code]], lengths[code] = (
                self._added[data[start:end].tobytes()],
                1,
            )

        token_counts = lengths[codes]
        ids = subword_ids[concat_ranges(offsets[codes], token_counts)].astype(
            "<u4", copy=False
        )
        return binary_array(
            ids,
            offsets_from_lengths(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of added tokens, using leftmost-longest matching."""
        content, spans = data.tobytes(), []
        if present := sorted(
            (token for token in self._added if token in content), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            spans = [
                m.span()
                for bounds in zip(offsets, offsets[1:])
                for m in pattern.finditer(content, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _decode_chunk(self, packed: pa.Array) -> pa.Array:
        ids, offsets = _unpack(packed)
        data, token_offsets = flatten_bytes(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        texts = binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def count_ids(ids: Column) -> Column:
    """Return the number of token ids in a packed value."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def id_array(ids: Column) -> Column:
    """Convert packed token ids to an ``array<int>``."""

    def unpack_to_lists(packed: pa.Array) -> pa.Array:
        values, offsets = _unpack(packed)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )

    return map_chunks(ids, unpack_to_lists, "array<int>")


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed ids take {ID_BYTES} bytes each")
    return data.view("<u4"), offsets // ID_BYTES


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
