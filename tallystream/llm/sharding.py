"""Consistent-hash sharding with virtual nodes and bounded loads.

The ring is a fixed grid of ``CELLS`` cells.  Every shard owns many virtual
nodes on it, and a row belongs to the first virtual node at or after the cell
its key hashes to.  No shard takes more than its capacity: rows that find
their shard full continue clockwise to the next shard with room.  Capacities
add up to the number of rows, so the shards' row counts differ by one at
most, while all but the overflowing rows stay where plain consistent hashing
puts them; adding a shard therefore moves few rows.

Only counts per ring cell reach the driver (at most ``CELLS`` numbers,
whatever the number of rows).  Rows are ranked within a cell and one of
``SPREAD`` parts of it, so a key that holds a large share of all rows is
ranked in many tasks and its rows fill several shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 13
SPREAD = 16
VIRTUAL_NODES = 100


def ring_nodes(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The virtual nodes in clockwise order, as (cell, shard)."""
    nodes = []
    for shard in range(n_shards):
        for copy in range(virtual_nodes):
            digest = hashlib.sha256(f"shard {shard} node {copy}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") % CELLS, digest, shard))
    return [(cell, shard) for cell, _, shard in sorted(nodes)]


def place_counts(counts: dict[int, int], n_shards: int,
                 virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Split each cell's rows over the shards.

    Returns ``(cell, parts)`` with parts ``(until, shard, shift)``: the rows
    ranked below ``until`` in the cell (and not in an earlier part) go to
    ``shard``, at slot ``rank + shift``.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    nodes = ring_nodes(n_shards, virtual_nodes)
    cells = [cell for cell, _ in nodes]
    parts: dict[int, list[tuple[int, int, int]]] = {cell: [] for cell in counts}
    waiting = []

    def take(cell: int, shard: int, done: int) -> int:
        n = min(room[shard] - used[shard], counts[cell] - done)
        if n > 0:
            parts[cell].append((done + n, shard, used[shard] - done))
            used[shard] += n
        return done + max(n, 0)

    for cell in sorted(counts):  # rows go to their own shard while it has room
        at = bisect_left(cells, cell) % len(nodes)
        done = take(cell, nodes[at][1], 0)
        if done < counts[cell]:
            waiting.append((cell, at, done))
    for cell, at, done in waiting:  # the others continue clockwise
        while done < counts[cell]:
            at = (at + 1) % len(nodes)
            done = take(cell, nodes[at][1], done)
    return list(parts.items())


def assign_shards(rows: DataFrame, key: str, n_shards: int,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``rows`` should hold narrow columns only: they are shuffled once.  They
    are checkpointed first, so that counting and ranking see the same rows
    even when an executor is lost in between.  Null keys share one ring cell;
    repeated rows get slots of their own.  An empty table stays empty.
    Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot").checkpoint()
    names = rows.columns
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in names]), F.lit(SPREAD))
        .cast("int").alias("part"))

    sizes = placed.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"))
    before = (Window.partitionBy("cell").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = sizes.select("cell", "part", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    counts = {r.cell: r.n for r in
              sizes.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        place_counts(counts, n_shards, virtual_nodes),
        "cell int, parts array<struct<until: bigint, shard: int, shift: bigint>>")

    within = Window.partitionBy("cell", "part").orderBy("row")
    ranked = (placed.withColumn("in_part", F.row_number().over(within) - 1)
              .join(F.broadcast(offsets), ["cell", "part"])  # at most CELLS * SPREAD rows
              .join(F.broadcast(plan), "cell")               # at most CELLS rows
              .withColumn("rank", F.col("offset") + F.col("in_part"))
              .withColumn("to", F.element_at(
                  F.filter("parts", lambda p: F.col("rank") < p["until"]), 1)))
    return ranked.select("row.*", F.col("to.shard").alias("shard"),
                         (F.col("rank") + F.col("to.shift")).alias("slot"))
