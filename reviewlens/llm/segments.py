"""Token ids of text segments, each encoded once and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np

from reviewlens.llm.words import ragged


class SegmentCache:
    """Looks up the ids of segments and encodes those not seen before.

    ``encode`` maps a list of distinct segments to one id sequence each. The
    cache starts anew once it holds ``limit`` segments, which bounds its memory
    and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # of each slot in ids; slot 0 is unused

    def _add(self, segments: list[str]) -> None:
        self._store(segments, *self.encode(segments))

    def _store(self, segments: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.slots)
        used = int(self.ends[n])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < n + len(segments) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used:used + len(ids)] = ids
        self.ends[n + 1:n + 1 + len(segments)] = used + np.cumsum(lengths)
        self.slots.update(zip(segments, range(n + 1, n + 1 + len(segments))))

    def __call__(self, segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each segment."""
        if len(self.slots) > self.limit:
            self._clear()
        return self._find(segments)

    def _find(self, segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        slots = np.fromiter(map(self.slots.get, segments, repeat(0)), np.int64, len(segments))
        missing = np.flatnonzero(slots == 0)
        if len(missing):
            self._add(list(dict.fromkeys(segments[i] for i in missing.tolist())))
            slots[missing] = [self.slots[segments[i]] for i in missing.tolist()]
        starts = self.ends[slots - 1]
        lengths = self.ends[slots] - starts
        return self.ids[ragged(starts, lengths)], lengths
