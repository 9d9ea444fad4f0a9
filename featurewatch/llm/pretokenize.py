r"""Vectorized word boundary detection for byte-level BPE pre-tokenization.

Words match the standard pattern, ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|
\s+(?!\S)|\s+``. Its boundaries depend only on neighbouring characters, so they are found for a whole batch by
comparing shifted arrays of character classes.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, BLANK = range(4)
# Contraction suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a word-start mask over the UTF-8 bytes of ``data`` and its end offset. No word crosses ``boundaries``."""
    classes = _byte_classes(data)
    is_whitespace = classes == BLANK
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # Split off the last whitespace character before a word: a space prefixes the word, any other is its own word.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    classes = _code_point_classes(np.arange(128)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = np.repeat(
        _code_point_classes(distinct)[inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def _code_point_classes(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizers library, since Python may use a different Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        samples = ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
        return next(
            (
                char_class
                for char_class, sample in samples
                if len(pre_tokenize(sample + character)) == 1
            ),
            BLANK,
        )

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
