"""Exact Jaccard similarity join of texts as sets of word shingles.

Candidates come from PartEnum signatures.  Sets are grouped into bands of
nearly equal size.  For each band, a bound on how many elements two similar
sets can differ in follows from the similarity; the element domain is cut into
so many parts, each of them again into ``SECOND`` parts, that two similar sets
must agree in all elements of at least one enumerated subset of second-level
parts.  A hash of these elements is a signature, and similar sets share one:
no link is lost.

Equal sets are one node from the start.  The sets that share a signature form
a group around the smallest of them; links to that centre are checked first,
which joins most copies.  What remains apart is compared within its group by
parity sketches, whose differing bits never exceed the differing elements.
Only pairs that could still be similar are then checked exactly.  A group with
more such pairs than members gets its texts instead and returns links that
join its similar sets, so thousands of near copies never become millions of pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.components import connected_components
from tallystream.llm.shingles import mix, shingle_sets
from tallystream.llm.worker_memory import returning_memory
from tallystream.session import checkpoint_root, finished_shuffles_removed

SECOND, MISSES = 2, 1  # second-level parts of each part, and how many of them may differ
BLOCK = 4096           # sets compared with each other in one task
BLOCK_SHINGLES = 1 << 21  # and about how many shingles they may have together


class Bands:
    """Set sizes in bands, and how far similar sets of a band can differ."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:  # a similar set is at most 100 / percent times as large
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // percent))
        self.tops = np.array(self.tops, dtype=np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def parts(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First-level parts of a band, and how many of them are in reserve.

        With ``d`` differing elements at most, ``d // (MISSES + 1)`` parts can
        have more than ``MISSES`` of them.  One more part always agrees; the
        reserve makes up for parts in which a set has no elements.
        """
        differing = 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)
        needed = differing // (MISSES + 1) + 1
        reserve = needed // 32
        return needed + reserve, reserve


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(len(shingles))]))[0].astype(np.int64))


def signatures(sets: list[np.ndarray], bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of several sets, and the index of the set each belongs to.

    A set takes part in the comparison of its own band and of the next one.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    elements = np.concatenate(sets)
    values = mix(elements + np.uint64(0x51ED))
    found, owners = [], []
    for above in (0, 1):
        band = bands.of(sizes) + above
        parts, reserve = bands.parts(band)
        cells = parts * SECOND
        first = np.cumsum(cells) - cells
        spread = mix(elements ^ np.repeat(band.astype(np.uint64) * np.uint64(0x9E37), sizes)) >> np.uint64(32)
        cell = (spread * np.repeat(cells, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(cells.sum()), dtype=np.uint64)
        np.add.at(sums, cell + np.repeat(first, sizes), values)
        sums = sums.reshape(-1, SECOND)
        subsets = np.stack([sums[:, list(kept)].sum(axis=1, dtype=np.uint64)
                            for kept in combinations(range(SECOND), SECOND - MISSES)], axis=1)
        owner = np.repeat(np.arange(len(sets)), parts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        # Empty subsets say nothing; they only count for a set with more of them than reserve parts.
        empty = subsets == 0
        gaps = np.bincount(owner[empty.any(axis=1)], minlength=len(sets))
        keep = ~empty | (gaps > reserve)[owner][:, None]
        place = (band[owner] << 40 | part << 8)[:, None] + np.arange(subsets.shape[1])
        found.append(mix(subsets + mix(place.astype(np.uint64)))[keep])
        owners.append(np.broadcast_to(owner[:, None], keep.shape)[keep])
    return np.concatenate(found), np.concatenate(owners)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per bucket: whether it holds an odd number of elements.

    There are at least two buckets per element, in a power of two of bytes:
    enough to tell most candidates apart, at half a byte or less per element.
    """
    bits = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    counts = np.bincount((mix(shingles ^ np.uint64(0xC0DE)) & np.uint64(bits - 1)).astype(np.int64),
                         minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch with fewer buckets, as 64-bit words."""
    words = np.frombuffer(sketch, dtype=np.uint64).reshape(-1, size // 8)
    return np.bitwise_xor.reduce(words, axis=0)


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that cut no group (centre, i, j), and the number of each row's group."""
    def numbers(table: pa.Table) -> np.ndarray:
        keys = [table[name].to_numpy() for name in ("centre", "i", "j")]
        return np.cumsum(np.append(False, np.any([k[1:] != k[:-1] for k in keys], axis=0)))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*waiting, batch])
        group = numbers(table)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield table.slice(0, last), group[:last]
        waiting = table.slice(last).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, numbers(table)


def _possible_pairs(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a group that lie in different components and may be similar.

    Rows come sorted by group and size.  A group with more such pairs than
    members is crowded: its members are returned instead, with no ``b``.
    """
    for table, group in _whole_groups(batches):
        side, ids, roots, sizes = (table[c].to_numpy() for c in ("side", "set_id", "root", "n_shingles"))
        sketches = table["sketch"].to_pylist()
        widths = np.array([len(s) for s in sketches])
        members = np.bincount(group)
        pairs = np.zeros(len(members), dtype=np.int64)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for width in np.unique(widths).tolist():
            # A partner is as large or larger, up to the similarity's limit.
            usable = np.flatnonzero((widths >= width) & (widths <= 2 * width * 100 // percent))
            folded = np.stack([_folded(sketches[k], width) for k in usable.tolist()])
            at = np.zeros(len(sketches), dtype=np.int64)
            at[usable] = np.arange(len(usable))
            active, shift = np.flatnonzero(widths == width), 0
            while len(active):
                shift += 1
                active = active[active + shift < len(group)]
                other = active + shift
                near = ((group[active] == group[other]) & (sizes[other] * percent <= sizes[active] * 100)
                        & (pairs[group[active]] <= members[group[active]]))
                active, other = active[near], other[near]
                new = (roots[active] != roots[other]) & ((side[active] != side[other]) | (side[active] == 0))
                a, b = active[new], other[new]
                bits = np.bitwise_count(folded[at[a]] ^ folded[at[b]]).sum(axis=1, dtype=np.int64)
                maybe = bits * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
                left.append(a[maybe])
                right.append(b[maybe])
                pairs += np.bincount(group[a[maybe]], minlength=len(pairs))
        crowded = pairs > members
        a, b = np.concatenate(left), np.concatenate(right)
        keep = ~crowded[group[a]]
        a, b = a[keep], b[keep]
        inside = np.flatnonzero(crowded[group])
        rows = table.select(["centre", "i", "j", "side", "root"]).take(np.append(a, inside))
        yield from rows.append_column("a", pa.array(np.append(ids[a], ids[inside]))).append_column(
            "b", pa.array(np.append(ids[b], np.zeros(len(inside), np.int64)),
                          mask=np.arange(len(rows)) >= len(a))).combine_chunks().to_batches()


def _links_inside(group: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that join all similar sets of a crowded group, checked by the whole sets.

    Sets that earlier links have joined are not compared again, so there are
    fewer links than sets.
    """
    group = group.combine_chunks()
    side, ids, roots = (group[c].to_numpy() for c in ("side", "a", "root"))
    sets = [s for chunk in group["text"].chunks for s in shingle_sets(chunk, width)]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    known, elements = np.unique(np.concatenate(sets), return_inverse=True)
    component = np.unique(roots, return_inverse=True)[1]
    marked = np.zeros(len(known), dtype=bool)
    left, right = [], []
    for i in range(len(sets) - 1):
        apart = (component != component[i]) & ((side != side[i]) | (side == 0))
        apart &= np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent
        apart[:i] = False
        if not apart.any():
            continue
        own = elements[starts[i]:ends[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[elements[ends[i]:]], starts[i + 1:] - ends[i], dtype=np.int64)
        marked[own] = False
        similar = apart[i + 1:] & (100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared))
        joined, first = np.unique(component[i + 1:][similar], return_index=True)
        left += [ids[i]] * len(joined)
        right += ids[i + 1:][similar][first].tolist()
        component[np.isin(component, joined)] = component[i]
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _maybe_similar(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches do not rule out that they are similar."""
    for batch in batches:
        keep = []
        for _, _, n, m, a, b in zip(*(c.to_pylist() for c in batch.columns)):
            size = min(len(a), len(b))
            bits = int(np.bitwise_count(_folded(a, size) ^ _folded(b, size)).sum())
            keep.append(bits * (100 + percent) <= (n + m) * (100 - percent))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _describe_and_group(rows: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set of every text of ``rows`` (id, text), and the component of each linked set."""
    bands = Bands(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([i for _, i in sets], pa.int64())], names=["id", "n_shingles", "set_id"])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[int, np.ndarray] = {}
            total = 0
            for s in shingle_sets(batch.column(0), width):
                if len(s):
                    waiting[set_id(s)] = s
                    total += len(s)
                if total >= 1 << 19:
                    yield signed(waiting)
                    waiting, total = {}, 0
            if waiting:
                yield signed(waiting)

    def signed(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        found, owner = signatures(list(sets.values()), bands)
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.array(list(sets), np.int64)[owner])],
            names=["signature", "set_id"])

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows that repeat an id can bring a text of another set; those are left out.
            sketches = [parity_sketch(s) if len(s) and set_id(s) == wanted else None for s, wanted in
                        zip(shingle_sets(batch.column(1), width), batch.column(0).to_pylist())]
            sketches = pa.array(sketches, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, sketches],
                names=["set_id", "text", "n_shingles", "sketch"]).filter(sketches.is_valid())

    described = rows.mapInArrow(returning_memory(describe), "id long, n_shingles long, set_id long").checkpoint()

    # Sets that share a signature, grouped around the smallest of them.  Both uses of the
    # signatures read one shuffle; a frequent signature is streamed, never held.
    signs = (rows.select("text").mapInArrow(returning_memory(sign), "signature long, set_id long")
             .repartition("signature"))
    centres = (signs.groupBy("signature").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
               .where("centre < last").drop("last"))
    groups = signs.join(centres.hint("shuffle_hash"), "signature").select("centre", "set_id").distinct().checkpoint()

    # One text for each set in a group.
    first = described.groupBy("set_id").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"))
    needed = groups.select("set_id").distinct().join(first, "set_id")
    folder = f"{checkpoint_root(rows.sparkSession)}/similar-texts/{uuid.uuid4().hex}"
    (rows.join(needed, "id").select("set_id", "text", "n_shingles")
     .mapInArrow(returning_memory(sketch), "set_id long, text string, n_shingles long, sketch binary")
     .write.parquet(folder))
    texts = rows.sparkSession.read.parquet(folder)

    def check(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, by their whole sets."""
        both = (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b"))
        return both.mapInArrow(returning_memory(lambda batches: _similar(batches, width, percent)), "a long, b long")

    def side(name: str) -> DataFrame:
        return texts.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("sketch").alias(f"sketch_{name}"))

    spokes = (groups.where("centre <> set_id").select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
              .join(side("a"), "a").join(side("b"), "b")
              .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
              .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
              .mapInArrow(lambda batches: _maybe_similar(batches, percent), "a long, b long").distinct().checkpoint())
    links = check(spokes).checkpoint()
    roots = connected_components(links)

    # Groups that still hold several components; large ones are compared block by block.
    known = groups.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    # The sets of a group are about as large as its centre.
    split = (known.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"),
                                         F.max("root").alias("high"))
             .where("low < high and n > 2")
             .join(texts.select(F.col("set_id").alias("centre"), "n_shingles"), "centre", "left")
             .groupBy("centre").agg(F.ceil(F.max(F.greatest(
                 F.col("n") / BLOCK, F.col("n") * F.col("n_shingles") / BLOCK_SHINGLES))).cast("int").alias("blocks")))
    own = F.pmod(F.hash("set_id"), F.col("blocks"))
    placed = (known.join(split, "centre").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("centre", "set_id", "root", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"),
                      F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
                      .otherwise(2).alias("side"))
              .join(texts.drop("text"), "set_id"))
    found = (placed.repartition("centre", "i", "j").sortWithinPartitions("centre", "i", "j", "n_shingles", "set_id")
             .mapInArrow(lambda batches: _possible_pairs(batches, percent),
                         "centre long, i int, j int, side int, root long, a long, b long").checkpoint())
    crowded = found.where("b is null").drop("b").join(texts.select(F.col("set_id").alias("a"), "text"), "a")
    inside = crowded.groupBy("centre", "i", "j").applyInArrow(
        lambda group: _links_inside(group, width, percent), "a long, b long")
    rest = check(found.where("b is not null").select("a", "b").distinct())
    roots = connected_components(links.union(rest.union(inside).checkpoint()))
    return described, roots


def similar_texts(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct runs
    of ``width`` words, or the whole sequence of a shorter text) and
    ``component_id``, the smallest id that can be reached over links.  Null
    and blank texts have no shingles and stand alone.  Ids should be unique
    integers; rows that repeat an id are kept.

    Sets are known by a 64-bit hash: among a million different sets, two share
    one with a probability of about 3 in 100 million.
    """
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                       F.col(f"`{text_column}`").cast("string").alias("text"))
    with finished_shuffles_removed(docs.sparkSession):
        described, roots = _describe_and_group(rows, width, percent)
    joined = described.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = joined.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return joined.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
