"""Extract normalized words from text, including words obfuscated with inserted separators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurewatch.llm.batches import (
    TokenizedTexts,
    offsets_from_lengths,
    segment_ids,
    concat_ranges,
    split_words,
)

# Longer runs of letters are split into chunks of this length, since the cost per word is cubic in its length.
MAX_LETTERS = 24
MIN_SPELLED_OUT = 3


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Extract all lowercased letter runs, plus the joined form of spellings like ``i.d.i.o.t`` and ``i d i o t``."""
    tokens = split_words(texts.cast(pa.string()))
    runs = _strip_non_letters(pc.utf8_lower(tokens.vocabulary))
    joined = pc.replace_substring(runs, " ", "")
    variants = pc.if_else(
        pc.equal(runs, joined), runs, pc.binary_join_element_wise(runs, joined, " ")
    )
    merged_words, positions = _merge_spelled_out_words(joined, tokens)
    codes = np.insert(
        tokens.codes, positions, len(variants) + np.arange(len(positions))
    )
    offsets = tokens.offsets + np.searchsorted(positions, tokens.offsets)

    words = split_words(_split_long_words(pa.concat_arrays([variants, merged_words])))
    counts = np.diff(words.offsets)[codes]
    return TokenizedTexts(
        words.vocabulary,
        words.codes[concat_ranges(words.offsets[codes], counts)],
        offsets_from_lengths(counts)[offsets],
    )


def _strip_non_letters(tokens: pa.Array) -> pa.Array:
    tokens = pc.ascii_rtrim(tokens, ".,")
    return pc.ascii_trim(
        _replace_where(tokens, pc.invert(pc.utf8_is_alpha(tokens)), r"\PL+", " "), " "
    )


def _split_long_words(variants: pa.Array) -> pa.Array:
    may_be_long = pc.greater(pc.binary_length(variants), MAX_LETTERS)
    return _replace_where(variants, may_be_long, f"[^ ]{{{MAX_LETTERS}}}", r"\0 ")


def _replace_where(
    values: pa.Array, mask: pa.Array, pattern: str, replacement: str
) -> pa.Array:
    """Apply a regex replacement only where ``mask`` is true, avoiding the regex cost for most words."""
    return pc.replace_with_mask(
        values,
        mask,
        pc.replace_substring_regex(values.filter(mask), pattern, replacement),
    )


def _merge_spelled_out_words(
    letters: pa.Array, tokens: TokenizedTexts
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of single-letter tokens into words; return the words and the index of each word's first token."""
    letter_indices = np.flatnonzero(
        (pc.utf8_length(letters).to_numpy() == 1)[tokens.codes]
    )
    # Adding each token's text index creates a gap between texts, so runs cannot cross text boundaries.
    starts = np.flatnonzero(
        np.diff(
            letter_indices + segment_ids(tokens.offsets)[letter_indices], prepend=-2
        )
        > 1
    )
    run_offsets = np.append(starts, len(letter_indices)).astype(np.int32)
    is_long_enough = np.diff(run_offsets) >= MIN_SPELLED_OUT
    runs = pa.ListArray.from_arrays(
        run_offsets, letters.take(tokens.codes[letter_indices])
    ).filter(is_long_enough)
    return pc.binary_join(runs, ""), letter_indices[starts[is_long_enough]]
