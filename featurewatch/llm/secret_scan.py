"""Detect and redact credentials in text.

Three regex patterns match well-known secret formats. Other secrets are detected by entropy: a window slides
over every long run of characters from a key alphabet, and the run is reported if its Shannon entropy reaches
that alphabet's threshold, unless it is allow-listed. Rows are scanned within their partitions, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from featurewatch.llm.batches import map_chunks


class SecretPattern(NamedTuple):
    """A known secret format. ``min_length`` applies to the last capture group, or the full match if there is none."""

    kind: str
    pattern: str
    min_length: int


class Alphabet(NamedTuple):
    """An ASCII character class and its entropy threshold, in bits per character over ``window`` characters."""

    kind: str
    characters: str
    window: int
    min_bits: float


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)
ALPHABETS = (
    Alphabet("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
    Alphabet("entropy_base32", "A-Z0-9", 20, 3.6),
    Alphabet("entropy_hex", "0-9A-Fa-f", 20, 3.0),
)
# High-entropy false positives: UUIDs, integrity digests, placeholders, sequential letters or digits,
# and identifiers or paths made of words and short numbers.
ALLOW_LIST = (
    r"^(?:.*/)?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i:example|placeholder|changeme|abcdefghij|0123456789)",
    r"^(?:[A-Z][a-z]++|[a-z]{3,}+|(?:[A-Z]++|[a-z]++|[0-9]{1,8}+)(?![A-Za-z0-9])|v[0-9]|[+/_-])++$",
)
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
REDACTION_MARKER = "[SECRET]"


class SecretScanner:
    """Detect secrets using known patterns and entropy thresholds.

    Each candidate, a maximal run of characters from any of the ``alphabets``, is searched for the ``allow_list``
    patterns. These suppress only entropy-based findings, never matches of ``SECRET_PATTERNS``.
    """

    def __init__(
        self,
        alphabets: Sequence[Alphabet] = ALPHABETS,
        allow_list: Sequence[str] = ALLOW_LIST,
    ) -> None:
        self._shapes = [
            (spec, re.compile(spec.pattern, re.ASCII)) for spec in SECRET_PATTERNS
        ]
        self._runs = [
            (alphabet, re.compile(f"[{alphabet.characters}]{{{alphabet.window},}}"))
            for alphabet in alphabets
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        chars = re.findall(
            "|".join(f"[{alphabet.characters}]" for alphabet in alphabets),
            bytes(range(33, 127)).decode(),
        )
        self._candidate = re.compile(
            f"[{re.escape(''.join(chars))}]{{{min(alphabet.window for alphabet in alphabets)},}}"
        )
        self._any_sign = "|".join(
            [*(spec.pattern for spec in SECRET_PATTERNS), self._candidate.pattern]
        )

    def find(self, text: Column) -> Column:
        """Return the secrets in a full text as an array of (``kind``, ``start``, ``end``) structs.

        Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by
        kind in declaration order. Each pattern yields its leftmost non-overlapping matches; a high-entropy run
        is added unless earlier spans already cover it. Null and empty texts return an empty array.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = {
                row: self._scan(text) for row, text in self._suspects(texts)
            }
            return pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))],
                pa.list_(SPAN_TYPE),
            )

        return map_chunks(
            text, find_spans, "array<struct<kind: string, start: long, end: long>>"
        )

    def redact(self, text: Column, marker: str = REDACTION_MARKER) -> Column:
        """Replace each secret with ``marker``, merging overlapping spans. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted_by_row = {
                row: _replace(text, self._scan(text), marker)
                for row, text in self._suspects(texts)
            }
            return pa.array(
                [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
            )

        return coalesce(map_chunks(text, redact_batch, "string"), text)

    def _suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Yield the index and text of rows that may contain secrets, prefiltered in a single Arrow regex pass."""
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, self._any_sign)
        ).tolist():
            yield row, texts[row].as_py()

    def _scan(self, text: str) -> list[tuple[str, int, int]]:
        spans = [
            (spec.kind, *match.span())
            for spec, pattern in self._shapes
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= spec.min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            covered[start:end] = True
        for kind, start, end in self._random_runs(text):
            if not covered[start:end].all():
                spans.append((kind, start, end))
                covered[start:end] = True
        return sorted(spans, key=lambda span: span[1])

    def _random_runs(self, text: str) -> Iterator[tuple[str, int, int]]:
        for candidate in self._candidate.finditer(text):
            if any(pattern.search(candidate[0]) for pattern in self._allowed):
                continue
            for alphabet, pattern in self._runs:
                for run in pattern.finditer(text, *candidate.span()):
                    if any(
                        entropy >= alphabet.min_bits
                        for entropy in window_entropies(run[0], alphabet.window)
                    ):
                        yield alphabet.kind, *run.span()


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over the text.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Each step changes only
    two counts, so the sum is updated incrementally.
    """
    c_log_c = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = dict.fromkeys(text, 0), 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += c_log_c[counts[incoming]] - c_log_c[counts[incoming] - 1]
        if end >= window:
            yield math.log2(window) - total / window
            outgoing = text[end - window]
            total -= c_log_c[counts[outgoing]] - c_log_c[counts[outgoing] - 1]
            counts[outgoing] -= 1


def _replace(text: str, spans: list[tuple[str, int, int]], marker: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])
