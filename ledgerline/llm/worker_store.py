"""What a Python worker keeps between its tasks: the store of one operator at a time.

Spark's workers live on after a task. Vocabularies and remembered words are worth keeping for
the next task of the same operator, but would add up over the operators of a pipeline.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

STORE: dict[str, Any] = {}


def kept(name: str, build: Callable[[], Any]) -> Any:
    """This worker's store of the given name, built on first use; another operator's store goes first."""
    if name not in STORE:
        release()
        STORE[name] = build()
    return STORE[name]


def release() -> None:
    """Give the memory of any store back; operators without a store call this as a task starts."""
    if STORE:
        STORE.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
