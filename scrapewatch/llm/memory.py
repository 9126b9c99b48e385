"""Keeping Python workers small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def returns_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run``, followed by giving freed memory back to the system.

    Spark keeps workers for later tasks; without this each idle one holds what its last task needed.
    """

    @wraps(run)
    def wrapped(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return wrapped
