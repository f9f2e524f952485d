"""State that lives as long as a Python worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_HOLDER = "hoopscope_worker_state"


def worker_state(key, build: Callable):
    """The value of ``build()`` for ``key``, built once in each Python worker.

    The package's functions travel to the workers by value, so their module
    globals are new in every task.  Loaded tokenizers and their word caches
    are kept in a module registered under a name of their own instead.
    """
    holder = sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))
    values = holder.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = build()
    return values[key]


def free_worker_state() -> None:
    """Give back what earlier tasks of other kinds left in this Python worker: word caches take hundreds of megabytes."""
    if _HOLDER in sys.modules:
        sys.modules[_HOLDER].__dict__.get("values", {}).clear()
