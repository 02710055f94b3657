"""Keep Python workers small while they wait for their next task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

Run = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def return_freed_memory() -> None:
    """Give memory that is no longer used back to the operating system.

    Large Arrow batches make glibc's allocator keep tens of megabytes of freed
    memory, which only ``malloc_trim`` returns; other C libraries lack it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def returning_memory(run: Run) -> Run:
    """``run``, for ``mapInArrow``, followed by the return of the memory that the task has freed.

    Spark keeps the workers of finished tasks, so what they hold would be
    missing in every later job.
    """
    def tidy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        return_freed_memory()

    return tidy
