"""Document-level text features for the quality model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from featurewatch.llm.batches import (
    flatten_bytes,
    list_array,
    map_chunks,
    segment_ids,
    reduce_segments,
    split_words,
)
from featurewatch.llm.quality_rules import STOP_WORDS

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "'\"()-",
    "#$%&*+=@^~",
    "/<>[\\]_`{|}",
)
N_FEATURES = len(CHARACTER_CLASSES) + 6
# Added to the denominators so that very short texts cannot produce extreme ratios.
SMOOTHING_BYTES, SMOOTHING_WORDS = 40, 8
# Stop words indicate prose, but the ratio is capped so that stop word stuffing cannot mask poor quality.
MAX_STOP_WORD_SHARE = 0.25


def text_features(text: Column) -> Column:
    """Compute ``N_FEATURES`` character class, word type and repetition ratios in [0, 1]. Null is treated as empty."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            np.hstack([_character_shares(texts), _word_shares(texts)]).astype(
                np.float32
            )
        )

    return map_chunks(text, extract_features, "array<float>")


def _character_shares(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    counts = np.bincount(
        segment_ids(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes)[:, 1:] / (
        np.diff(offsets)[:, None] + SMOOTHING_BYTES
    )


def _word_shares(texts: pa.Array) -> np.ndarray:
    vocabulary, codes, offsets = split_words(texts)
    text_ids = segment_ids(offsets)

    def count_matching(vocabulary_mask: pa.Array) -> np.ndarray:
        return reduce_segments(
            np.add, vocabulary_mask.cast(pa.int32()).to_numpy()[codes], offsets
        )

    word_keys, word_counts = np.unique(
        text_ids * len(vocabulary) + codes, return_counts=True
    )
    max_word_counts = reduce_segments(
        np.maximum,
        word_counts,
        np.searchsorted(word_keys, np.arange(len(offsets)) * len(vocabulary)),
    )
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = np.sort(
        ((text_ids[1:] * len(vocabulary) + codes[:-1]) * len(vocabulary) + codes[1:])[
            same_text
        ]
    )
    stop_word_counts = count_matching(
        pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
    )
    counts = [
        max_word_counts,
        np.bincount(
            text_ids[1:][same_text][1:][bigrams[1:] == bigrams[:-1]],
            minlength=len(texts),
        ),
        np.bincount(
            text_ids[1:][same_text & (codes[1:] == codes[:-1])], minlength=len(texts)
        ),
        np.minimum(stop_word_counts, MAX_STOP_WORD_SHARE * np.diff(offsets)),
        count_matching(pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))),
        count_matching(pc.greater(pc.utf8_length(vocabulary), 15)),
    ]
    return np.column_stack(counts) / (np.diff(offsets)[:, None] + SMOOTHING_WORDS)
