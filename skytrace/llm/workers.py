"""Memory of the Python workers that Spark keeps from task to task."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa

from skytrace.llm import hashing, tokens

_works_on: str | None = None


def start_work(on: str) -> None:
    """Begin a task of an operator, freeing what tasks of another one left in this process.

    Tasks of one operator share word caches and tables; without this, a worker would keep
    those of every operator of a pipeline. The freed memory goes back to the system.
    """
    global _works_on
    if _works_on == on:
        return
    if _works_on is not None:
        tokens.encoder.cache_clear()
        hashing.forget_tables()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
        if trim is not None:
            trim(0)
    _works_on = on
