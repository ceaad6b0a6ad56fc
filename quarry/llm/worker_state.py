"""Word caches and tables that Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_HELD: dict = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """The object that ``make`` built for ``key`` in this worker process.

    Spark reuses workers for all jobs of an application. Only the object asked for last is kept, so what one operator
    caches is gone once another one starts.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]
