"""Numbering of the distinct strings that a task meets, with a value worked out once for each."""

from __future__ import annotations

from collections.abc import Callable

#: Strings held before the numbering starts anew; it bounds a worker's memory, not the work.
MOST = 400_000


class Numbers(dict):
    """Gives each new key the next number: ``map(numbers.__getitem__, keys)``."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


class Memo:
    """Values of distinct keys, worked out in batches of new keys."""

    def __init__(self, work: Callable[[list], list]):
        self.work, self.numbers, self.values = work, Numbers(), []

    def start(self) -> None:
        """Call between slices: forgets all if too much is held."""
        if len(self.numbers) > MOST:
            self.numbers, self.values = Numbers(), []

    def settle(self) -> list:
        """The values by number, after those of new keys are worked out."""
        if new := len(self.numbers) - len(self.values):
            keys = reversed(self.numbers)
            self.values += self.work([next(keys) for _ in range(new)][::-1])
        return self.values
