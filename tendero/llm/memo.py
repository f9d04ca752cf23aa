"""A bounded memory of a function's results."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Maps keys to `function(key)`, remembering short keys.

    It remembers at most `limit` keys, the first it meets: frequent ones come
    early, and the rest is worked out each time.
    """

    def __init__(self, function: Callable[[Any], Any], limit: int = 400_000, longest: int = 60):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key: Any) -> Any:
        value = self.function(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value
