"""Running (prefix) aggregates over an ordered log, split into buckets.

Several jobs need a value "over this row and every earlier row": the highest
time seen so far in a log partition, the running count and sum of a movie,
the position of a rating in arrival order.  The textbook form is a window
``partitionBy(key).orderBy(order)``, which puts every row of a key in one
task.  A log partition or a hot movie can hold a large share of all rows,
so that does not scale.

Instead the rows are cut into buckets that follow the order (an offset range
or a time slice):

1. aggregate each ``(key, bucket)`` to one row (partial aggregation, so the
   shuffle carries one row per bucket, not per record);
2. run the prefix over those bucket rows, per key -- a key has at most as
   many rows here as there are buckets;
3. join the carried value back on ``(key, bucket)``; the big side is
   shuffled by ``(key, bucket)``, which spreads a hot key over many tasks;
4. finish with a running window inside each ``(key, bucket)``, which reuses
   the partitioning of step 3 and combines with the carried value.

Only associative measures are supported: count, sum, max and min.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PREFIX = "__carry_"


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` is count, sum, max or min."""

    name: str
    kind: str
    column: str | None = None


def _partial(m: Measure) -> Column:
    if m.kind == "count":
        return F.count(F.lit(1)).alias(m.name)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[m.kind]
    return agg(m.column).alias(m.name)


def _combine(m: Measure, carried: Column, running: Column) -> Column:
    if m.kind in ("count", "sum"):
        return F.coalesce(carried, F.lit(0)) + running
    pick = F.greatest if m.kind == "max" else F.least
    return pick(carried, running)


def _add_up(m: Measure, earlier: Column, carried: Column) -> Column:
    """Two values of which either may be missing."""
    if m.kind in ("count", "sum"):
        return F.coalesce(earlier + carried, earlier, carried)
    return (F.greatest if m.kind == "max" else F.least)(earlier, carried)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    measures: Sequence[Measure],
    decorate_carry: Callable[[DataFrame], DataFrame] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure: its value over this and all earlier rows.

    ``keys`` split the log into independent sequences (may be empty for one
    global sequence).  ``bucket`` is a column of ``df`` that never decreases
    along ``order`` within a key.  ``order`` must be unique within a key.
    ``decorate_carry`` may add columns to the per-bucket table (one row per
    key and bucket), e.g. a dimension lookup, before it is joined back.
    ``earlier`` continues a log: for each key it has the measures' values, in
    columns of their names, over rows that came before ``df``.
    """
    keys = list(keys)
    group = keys + [bucket]
    partials = df.groupBy(*group).agg(*[_partial(m) for m in measures])

    before = Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for m in measures:
        prior = F.sum(m.name) if m.kind in ("count", "sum") else (
            F.max(m.name) if m.kind == "max" else F.min(m.name))
        carry_cols.append(prior.over(before).alias(_PREFIX + m.name))
    carry = partials.select(*group, *carry_cols)
    if earlier is not None:
        values = earlier.select(*keys, *[F.col(m.name).alias("__earlier_" + m.name) for m in measures])
        carry = carry.join(values, keys, "left").select(*group, *[
            _add_up(m, F.col("__earlier_" + m.name), F.col(_PREFIX + m.name)).alias(_PREFIX + m.name)
            for m in measures])
    if decorate_carry is not None:
        carry = decorate_carry(carry)

    joined = df.join(carry, group, "inner")
    within = (Window.partitionBy(*group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for m in measures:
        if m.kind == "count":
            running = F.count(F.lit(1)).over(within)
        else:
            running = {"sum": F.sum, "max": F.max, "min": F.min}[m.kind](m.column).over(within)
        out = out.withColumn(m.name, _combine(m, F.col(_PREFIX + m.name), running))
    return out.drop(*[_PREFIX + m.name for m in measures])


def global_row_number(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "row_number",
                      buckets: int = 64) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-task window.

    ``order`` lists ``(column, ascending)`` pairs and must be unique.  The
    leading column is cut into ``buckets`` ranges at approximate quantiles
    (a small list of boundaries computed once); a row's bucket is the number
    of boundaries that come before its value, so buckets follow the order
    and equal values share a bucket.  The running count is then carried
    across buckets as in ``running_aggregates``.
    """
    lead, ascending = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.where(F.col(lead).isNotNull()).approxQuantile(lead, probs, 0.001)))
    col = F.col(lead)
    before = [F.when(col > F.lit(b) if ascending else col < F.lit(b), 1).otherwise(0)
              for b in bounds]
    bucket = sum(before, F.lit(0)) if before else F.lit(0)
    keyed = df.withColumn("__range", bucket)
    sort = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    numbered = running_aggregates(keyed, [], "__range", sort, [Measure(name, "count")])
    return numbered.drop("__range")
