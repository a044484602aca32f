"""A memory of results that drops what wasn't asked for lately."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Results by key, made on first use. Beyond ``most`` entries, those unused since the last clearing go.

    Results of keys over ``longest`` in length are made anew each time, so that long keys don't fill the memory.
    """

    def __init__(self, make: Callable, most: int, longest: int | None = None):
        super().__init__()
        self.make, self.most, self.longest, self.older = make, most, longest, {}

    def __missing__(self, key):
        if self.longest is not None and len(key) > self.longest:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def clear_unused(self) -> None:
        """Call between batches: ages the entries once there are too many."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
