"""What a finished task leaves in its Python worker."""

import re
import sys
from pathlib import Path

import pytest

from tallystream.llm.worker_memory import returning_memory


def used_mb() -> int:
    return int(re.search(r"Anonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) >> 10


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_finished_task_returns_the_memory_that_it_freed():
    kept = []

    def run(batches):
        blocks = [b"x" * 50_000 for _ in range(4000)]
        kept.append(b"x" * 50_000)  # lies behind the others, so the allocator's heap cannot shrink by itself
        del blocks
        yield from batches

    before = used_mb()
    assert list(returning_memory(run)([1, 2])) == [1, 2]
    assert used_mb() - before < 50
    kept.clear()
