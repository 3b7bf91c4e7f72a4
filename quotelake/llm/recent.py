"""A bounded memory of computed values, for words that recur within a task."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Maps keys to ``compute(key)``, remembering recently used ones.

    When ``limit`` new keys have come in, they become the earlier generation
    and replace the one before; keys still in use move on.
    """

    def __init__(self, compute: Callable, limit: int = 500_000):
        super().__init__()
        self.compute, self.limit, self.earlier = compute, limit, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.earlier = dict(self)
            self.clear()
        self[key] = value
        return value
