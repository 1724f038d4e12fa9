"""What a Python worker remembers of its earlier work, in limited memory."""

from __future__ import annotations

from collections.abc import Callable

# Bytes that an entry takes beside its key's and its value's own.
ENTRY = 170
# Entries that are added at once.
SLICE = 1 << 10


class Remembered:
    """Values that follow from their keys, in about ``most`` bytes.

    Entries are in two halves. A key that is used moves to the newer half. When that
    is full, the older half is dropped, so frequent keys stay.
    """

    def __init__(self, most: int = 160 << 20):
        self.most = most
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def values(self, keys: list[bytes], make: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The values of distinct ``keys``; ``make`` gives those not remembered."""
        found = list(map(self.newer.get, keys))
        moved = [i for i, v in enumerate(found) if v is None]
        earlier = list(map(self.older.get, map(keys.__getitem__, moved)))
        unknown = [keys[i] for i, v in zip(moved, earlier) if v is None]
        made = iter(make(unknown) if unknown else [])
        for at in range(0, len(moved), SLICE):
            places = moved[at : at + SLICE]
            values = [next(made) if v is None else v for v in earlier[at : at + SLICE]]
            names = [keys[i] for i in places]
            if self.size > self.most // 2:
                self.newer, self.older, self.size = {}, self.newer, 0
            self.newer.update(zip(names, values))
            self.size += sum(map(len, names)) + sum(map(len, values)) + ENTRY * len(names)
            for i, value in zip(places, values):
                found[i] = value
        return found
