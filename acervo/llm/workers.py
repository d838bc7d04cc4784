"""Caching and memory cleanup for Python workers.

Spark reuses its workers throughout an application. Memory retained by one step counts against
the executor's memory in every later step, even in those that run no Python.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

WORKER_CACHE: dict[str, object] = {}

# glibc malloc retains freed heap memory located below any live allocation.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


@contextmanager
def tidy_worker(uses: str | None = None) -> Iterator[None]:
    """Evict all `WORKER_CACHE` keys except `uses` on entry, and release unused memory on exit."""
    for key in WORKER_CACHE.keys() - {uses}:
        del WORKER_CACHE[key]
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if _trim_heap:
            _trim_heap(0)
