"""Interleave sources so that every prefix follows their target weights.

The rows of each source are dealt, in random order, into blocks of
``BLOCK_ROWS``.  A source with weight ``w`` must have its block number ``j``
(from 0) read between slots ``j / w`` and ``(j + 1) / w``: the block's release
time and deadline.  Of the blocks released so far, the one with the earliest
deadline comes next, which keeps every source within one block of its share
after any number of slots.

Both times are worked out from the exact weights in whole numbers, so nothing
adds up however long the mixture is.  When a source is used up, the shares of
the others grow and the count of slots begins anew.  No row is dropped or
repeated.

The driver goes through the turns once, one step per block, and keeps only how
far each source has come at the start of each run of slots.  From these states,
tasks deal the same turns again and note them for the rows.  A run has at least
``SLOTS_PER_SOURCE`` slots for each source, so the states stay a small part of
the blocks, also with a hundred thousand sources.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice, repeat

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16
RUN_SLOTS = 1 << 16
SLOTS_PER_SOURCE = 16
PARTS = 256  # each source is ranked in so many tasks

# A run of slots: for each source its weight, its blocks before the count began, those since, and all from there on.
RUN = ("start long, slots long, "
       "sources array<struct<source: string, weight: double, first: long, done: long, left: long>>")


def shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportion of the weights; a weight of zero becomes a minute one."""
    least = (max(weights.values()) or 1.0) * 2.0 ** -60
    exact = {s: Fraction(max(w, least)) for s, w in weights.items()}
    unit = max(w.denominator for w in exact.values())  # all are powers of two
    return {s: int(w * unit) for s, w in exact.items()}


def turns(weights: dict[str, float], done: dict[str, int]) -> Iterator[str]:
    """The source of every slot, by earliest deadline among released blocks, without end.

    ``done`` blocks of each source have had their turn.
    """
    return turns_by_share(shares(weights), done)


def turns_by_share(share: dict[str, int], done: dict[str, int]) -> Iterator[str]:
    """``turns`` for weights in whole numbers."""
    if len(share) == 1:
        yield from repeat(*share)
    whole = sum(share.values())
    now = sum(done.values())
    waiting = [(done[s] * whole // share[s], s, done[s]) for s in share]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    while True:
        while waiting and waiting[0][0] <= now:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * whole // share[source]), source, block))
        _, source, block = heapq.heappop(ready)
        yield source
        heapq.heappush(waiting, ((block + 1) * whole // share[source], source, block + 1))
        now += 1


def all_turns(weights: dict[str, float], first: dict[str, int], done: dict[str, int],
              left: dict[str, int]) -> Iterator[str]:
    """The source of every slot until no blocks are left.

    The last three say how far each source is, as in ``RUN``, and are kept up
    to date.  Sources without further blocks leave ``left``.
    """
    share = shares(weights) if left else {}
    while left:
        for source in turns_by_share({s: share[s] for s in left}, {s: done[s] for s in left}):
            done[source] += 1
            ended = done[source] == left[source]
            if ended:  # the others share its part from here on, and the count begins anew
                for s in left:
                    first[s] += done[s]
                    left[s] -= done[s]
                    done[s] = 0
                del left[source]
            yield source
            if ended:
                break


def plan(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple]:
    """All slots, in runs as ``RUN`` describes them."""
    left = {s: n for s, n in blocks.items() if n > 0}
    first, done = dict.fromkeys(left, 0), dict.fromkeys(left, 0)
    size, total = max(RUN_SLOTS, SLOTS_PER_SOURCE * len(left)), sum(left.values())
    least = (max(weights.values(), default=0) or 1.0) * 2.0 ** -60
    weights = {s: float(max(weights[s], least)) for s in left}
    order, runs = all_turns(weights, first, done, left), []
    for start in range(0, total, size):
        runs.append((start, min(size, total - start), [(s, weights[s], first[s], done[s], left[s]) for s in left]))
        for _ in islice(order, size):
            pass
    return runs


def slots_of(run: tuple) -> dict[str, tuple[int, list[int]]]:
    """For each source with a turn in the run: its first block there, and the slots from that block on."""
    start, slots, sources = run
    names, *columns = zip(*sources)
    order = all_turns(*(dict(zip(names, column)) for column in columns))
    found: dict[str, list[int]] = {}
    for slot, source in enumerate(islice(order, slots), start):
        found.setdefault(source, []).append(slot)
    return {s: (first + done, found[s]) for s, _, first, done, _ in sources if s in found}


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id",
                weights: dict[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """Add ``slot`` (the block's turn) and ``position`` (the row's place in the mixture).

    ``weights`` gives the target weight of each source; sources that it lacks,
    and all sources without it, weigh their number of rows to the power
    ``temperature``.  Rows without a source form a source of their own.
    Reading by ``position`` gives the mixture; positions are unique, with gaps
    after blocks that are not full.  Repeated rows get a place each.  Existing
    columns with these two names are replaced.

    One number per source and part reaches the driver: a source is ranked in
    ``PARTS`` parts, also when it holds most rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "position")
    names = [F.col(f"`{c}`") for c in docs.columns]
    name = F.col(f"`{source}`").cast("string")
    rows = docs.select(
        F.struct(*names).alias("row"), F.coalesce(F.concat(F.lit("="), name), F.lit("none")).alias("from"),
        F.xxhash64(F.lit(11), F.col(f"`{key}`")).alias("draw"), F.xxhash64(*names).alias("tie"))
    rows = rows.withColumn("part", F.shiftrightunsigned("draw", 56).cast("int"))

    sizes = rows.groupBy("from", "part").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[str, int] = {}
    parts: dict[str, list[tuple[int, int, int]]] = {}  # part, its first rank, the rank after its last one
    for name, part, n in sorted(sizes):
        offset = counts.get(name, 0)
        counts[name] = offset + n
        parts.setdefault(name, []).append((part, offset, offset + n))
    given = {f"={s}": w for s, w in (weights or {}).items()}
    runs = plan({s: -(-n // BLOCK_ROWS) for s, n in counts.items()},
                {s: given.get(s, n ** temperature) for s, n in counts.items()})

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, slots, sources in batch.itertuples(index=False):
                found = []
                run = (start, slots, [tuple(x[k] for k in ("source", "weight", "first", "done", "left")) for x in sources])
                for name, (first, at) in slots_of(run).items():
                    for part, offset, end in parts[name]:
                        low = max(first, offset // BLOCK_ROWS)
                        high = min(first + len(at), -(-end // BLOCK_ROWS))
                        if low < high:
                            found.append((name, part, offset, low, at[low - first:high - first]))
                yield pd.DataFrame(found, columns=["from", "part", "offset", "first", "slots"])

    dealt = spark.createDataFrame(runs, RUN).mapInPandas(
        deal, "from string, part int, offset long, first long, slots array<long>")
    places = dealt.groupBy("from", "part").agg(
        F.min("offset").alias("offset"), F.min("first").alias("first"),
        F.flatten(F.array_sort(F.collect_list(F.struct("first", "slots")))["slots"]).alias("slots"))

    within = Window.partitionBy("from", "part").orderBy("draw", "tie")
    # Joined after ranking, by the same keys: the rows are shuffled once.
    ranked = rows.withColumn("number", F.row_number().over(within) - 1).join(places, ["from", "part"])
    rank = F.col("offset") + F.col("number")
    block = F.floor(rank / BLOCK_ROWS)
    slot = F.get(F.col("slots"), (block - F.col("first")).cast("int"))
    return ranked.select("row.*", slot.alias("slot"), (slot * BLOCK_ROWS + rank % BLOCK_ROWS).alias("position"))
