"""Track a store's committed load IDs, range-encoded so that state does not grow with each micro-batch."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

_NUMERIC_SUFFIX_PATTERN = re.compile(r"(.*?)(0|[1-9][0-9]{0,17})", re.DOTALL)


class LoadIds:
    """An ordered, range-encoded collection of load IDs.

    Attributes:
        entries: serializable form of the IDs. Sequential IDs, such as ``batch-0`` to ``batch-999``, are stored
            as the single range ``("batch-", 0, 999)``. IDs without a numeric suffix are stored unchanged.
    """

    def __init__(self, entries: Iterable[str | Sequence] = ()) -> None:
        self.entries: list[str | tuple[str, int, int]] = []
        for entry in entries:
            self._add(_parse_load_id(entry) if isinstance(entry, str) else tuple(entry))

    def __contains__(self, load_id: str) -> bool:
        if isinstance(parsed_id := _parse_load_id(load_id), str):
            return parsed_id in self.entries
        ranges = (entry for entry in self.entries if isinstance(entry, tuple))
        return any(
            prefix == parsed_id[0] and first <= parsed_id[1] <= last
            for prefix, first, last in ranges
        )

    def __iter__(self) -> Iterator[str]:
        for entry in self.entries:
            if isinstance(entry, str):
                yield entry
            else:
                prefix, first, last = entry
                yield from (f"{prefix}{number}" for number in range(first, last + 1))

    def __len__(self) -> int:
        return sum(
            1 if isinstance(entry, str) else entry[2] - entry[1] + 1
            for entry in self.entries
        )

    def _add(self, entry: str | tuple[str, int, int]) -> None:
        if (
            isinstance(entry, tuple)
            and self.entries
            and isinstance(self.entries[-1], tuple)
        ):
            prefix, first, last = self.entries[-1]
            if entry[:2] == (prefix, last + 1):
                self.entries[-1] = prefix, first, entry[2]
                return
        self.entries.append(entry)


def _parse_load_id(load_id: str) -> str | tuple[str, int, int]:
    """Return a single-element range if the ID has a numeric suffix, otherwise the ID itself."""
    match = _NUMERIC_SUFFIX_PATTERN.fullmatch(load_id)
    return (match[1], int(match[2]), int(match[2])) if match else load_id
