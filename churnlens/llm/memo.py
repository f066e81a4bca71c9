"""A bounded memory of what a task has worked out before."""

from __future__ import annotations

from collections.abc import Callable


class _Half(dict):
    """Results by key; a key that is missing comes from the older half or is worked out."""

    def __init__(self, work: Callable, longest: int, older: dict):
        super().__init__()
        self.work, self.longest, self.older = work, longest, older

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.work(key)
        if len(key) <= self.longest:
            self[key] = found
        return found


class Memo:
    """Results of `work` by key, about twice `limit` of them at most.

    When the newer half is full it becomes the older one, and the older one
    goes; keys in use move back to the newer half. Keys longer than `longest`
    are worked out each time, so memory has a bound whatever the texts hold.
    """

    def __init__(self, work: Callable, limit: int = 400_000, longest: int = 40):
        self.work, self.limit, self.longest = work, limit, longest
        self.newer = _Half(work, longest, {})

    def all(self, keys: list) -> list:
        """The results of these keys."""
        if len(self.newer) > self.limit:
            self.newer.older = {}
            self.newer = _Half(self.work, self.longest, self.newer)
        return list(map(self.newer.__getitem__, keys))
