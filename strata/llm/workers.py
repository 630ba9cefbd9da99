"""Keeps the memory of Python workers small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

# Options of the C library's allocator.
TRIM_THRESHOLD, MMAP_THRESHOLD = -1, -3


def release_memory() -> None:
    """Returns freed memory to the system, as far as the platform's allocator allows."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def reuse_memory() -> None:
    """Lets short-lived arrays of up to 32 MB reuse freed memory, which the system would otherwise hand out anew each time.

    ``release_memory`` still returns it.
    """
    options = getattr(ctypes.CDLL(None), "mallopt", None)
    if options:
        options(MMAP_THRESHOLD, 32 << 20)
        options(TRIM_THRESHOLD, 256 << 20)


def tidy(f: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Wraps a function for ``mapInArrow`` so that its worker, which waits for further tasks, leaves no freed memory behind."""

    def run(batches):
        yield from f(batches)
        release_memory()

    return run
