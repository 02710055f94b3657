"""Runs a span finder over a table of texts: shared by the detectors of this package."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# kind, first character, character after the last one, and whether a fixed pattern found it
Span = tuple[str, int, int, bool]
SPANS = "array<struct<kind: string, start: int, stop: int, base: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                             ("base", pa.bool_())]))


def add_spans(docs: DataFrame, text_column: str, find: Callable[[], Callable[[str], list[Span]]],
              name: str = "spans") -> DataFrame:
    """Add the spans of every whole text; a null text has none.

    ``find`` is called once per task and returns the function from a text to
    its spans.  Positions count code points.  A column called ``name`` is
    replaced.
    """
    rows = docs.drop(name)
    names, at = rows.columns, rows.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = find()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "stop", "base"), s)) for s in spans_of(t.as_py() or "")]
                     for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _ARROW)],
                                             names=[*names, name])

    schema = rows.withColumn(name, F.lit(None).cast(SPANS)).schema
    return rows.mapInArrow(run, schema)


class Taken:
    """The characters that some spans cover, for quick overlap tests."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.stops: list[int] = []
        for _, start, stop, _ in sorted(spans, key=lambda s: s[1]):
            if self.stops and start < self.stops[-1]:
                self.stops[-1] = max(stop, self.stops[-1])
            else:
                self.starts.append(start)
                self.stops.append(stop)

    def free(self, start: int, stop: int) -> bool:
        """Whether no character from ``start`` to before ``stop`` is covered."""
        at = bisect_right(self.stops, start)
        return at == len(self.starts) or self.starts[at] >= stop


def joined(spans: str, base_only: bool = False):
    """``kind:start:stop`` of the spans in their order, joined by commas."""
    chosen = F.filter(spans, lambda s: s["base"]) if base_only else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def count_base(spans: str, kind: str):
    """How many spans of ``kind`` a fixed pattern found."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
