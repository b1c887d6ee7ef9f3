"""Near-duplicate vectors, found in the cells of a lattice.

1. Random projections bring each vector to eight dimensions, several times over.
   The nearest points of the E8 lattice, the densest packing there, are its cells:
   the one that holds it and the closest neighbouring ones.
2. Vectors that share a cell are compared by 128 random signs. Those likely to be
   close are connected, which gives small groups.
3. Each group is compared in full by cosine.

Pairs are only ever held inside a task. Equal vectors are folded into one first,
and large cells and groups are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.blocks import block_pairs, sorted_runs
from chatframes.llm.text_map import mix
from chatframes.operators.graph import connected_components
from chatframes.session import checkpoint_root

THRESHOLD = 0.98
# At cosine 0.98 two vectors share no cell of a table with a chance of 0.065 (measured), so
# three tables miss 3 pairs in 10,000. Closer pairs are missed less.
TABLES, CELLS, SCALE = 3, 3, 1.25
# Two vectors at cosine 0.98 differ in 8 of 128 signs on average, and in more than 26 with a
# chance below 1e-7; unrelated ones differ in at most 26 with a chance below 1e-11.
SIGNS, MOST_SIGNS_APART = 128, 26
CELL_BLOCK, GROUP_BLOCK = 4096, 8192
MOST_BROADCAST_CELLS = 100_000
_TILE = 512
_PAIRS_HELD = 1 << 20

# The 240 lattice points closest to the origin: two ones with any signs, or eight halves with an even number of minuses.
_STEPS = np.array([
    *([a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2)
      for a, b in product((1, -1), repeat=2)),
    *(s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0)])
_HASH_FACTORS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=8)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(size)
    return draw.normal(size=(size, 8 * TABLES)) / SCALE, draw.normal(size=(size, SIGNS))


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """Hashes of each unit vector's cells, CELLS for each table."""
    points = (unit @ _projections(unit.shape[1])[0]).reshape(-1, 8)
    home = nearest_lattice_point(points)
    nearness = (points - home) @ _STEPS.T
    beside = np.argpartition(-nearness, CELLS - 2, axis=1)[:, :CELLS - 1]
    cells = np.concatenate([home[:, None], home[:, None] + _STEPS[beside]], axis=1)
    hashed = (np.rint(cells * 2).astype(np.int64).view(np.uint64) * _HASH_FACTORS).sum(2)
    table = np.arange(len(points), dtype=np.uint64) % np.uint64(TABLES)
    return mix(hashed + mix(table + np.uint64(1))[:, None]).reshape(len(unit), -1)


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of the usable rows, by number of dimensions."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    values = column.flatten().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows][:, None] + np.arange(size)].astype(np.float64)
        largest = np.abs(vectors).max(1)  # not finite if any component is not
        usable = np.isfinite(largest) & (largest > 0)
        vectors = vectors[usable] / largest[usable, None]
        yield rows[usable], vectors / np.sqrt((vectors**2).sum(1))[:, None]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells and signs of usable vectors. Labels and sizes have cells of their own."""
    for batch in batches:
        apart = mix(batch["label_hash"].to_numpy().view(np.uint64))
        for rows, unit in _unit_vectors(batch["embedding"]):
            cells = mix(lattice_cells(unit) + (apart[rows] + np.uint64(unit.shape[1]))[:, None]).view(np.int64)
            signs = np.packbits(unit @ _projections(unit.shape[1])[1] > 0, axis=1).view(np.int64)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * cells.shape[1]
            kept = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(kept) for c in ("vec_id", "w1", "w2")), pa.array(signs[:, 0]), pa.array(signs[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel()))],
                names=["vec_id", "w1", "w2", "s1", "s2", "cells"])


def _join_up(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of all pairs (u, v)."""
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _whole_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that cut no run of equal keys, and where each row's run ends."""
    held: list[pa.Table] = []

    def ends(table: pa.Table) -> np.ndarray:
        values = np.stack([c.to_numpy() for c in table.columns[:keys]])
        return np.append(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1, table.num_rows)

    for batch in batches:
        if batch.num_rows:
            table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
            cuts = ends(table)
            if len(cuts) > 1:
                yield table[:cuts[-2]], np.repeat(cuts[:-1], np.diff(cuts[:-1], prepend=0))
                table = table[cuts[-2]:]
            held = [table]
    if held:
        yield held[0], np.full(held[0].num_rows, held[0].num_rows)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that keep vectors of one cell connected if few of their signs differ."""
    for table, ends in _whole_runs(batches, 3):
        ids, s1, s2 = table["id"].to_numpy(), *(table[c].to_numpy().view(np.uint64) for c in ("s1", "s2"))
        root, first, held = np.arange(len(ids)), np.arange(len(ids)), []
        step = pairs = 0
        while len(first):
            step += 1
            first = first[first + step < ends[first]]
            second = first + step
            apart = np.bitwise_count(s1[first] ^ s1[second]) + np.bitwise_count(s2[first] ^ s2[second])
            near = apart <= MOST_SIGNS_APART
            held.append((first[near], second[near]))
            pairs += len(held[-1][0])
            if not len(first) or pairs > _PAIRS_HELD:
                root = _join_up(root, *map(np.concatenate, zip(*held)))
                held, pairs = [], 0
        u, v = ids[root], ids
        yield pa.RecordBatch.from_arrays([pa.array(x[u != v]) for x in (u, v)], names=["u", "v"])


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, 3):
            group = group.combine_chunks()
            ids, block, copies = (group[c].to_numpy() for c in ("id", "block", "copies"))
            unit = next(_unit_vectors(group["embedding"].chunk(0)))[1]
            whole = group["low"][0] == group["high"][0]
            left = np.arange(len(ids)) if whole else np.flatnonzero(block == group["low"][0].as_py())
            right = left if whole else np.flatnonzero(block == group["high"][0].as_py())
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for at in range(0, len(left), _TILE):
                rows = left[at:at + _TILE]
                linked = (unit[rows] @ unit[right].T >= threshold) & (ids[rows][:, None] != ids[right])
                links[rows] += linked @ copies[right]
                if not whole:
                    links[right] += copies[rows] @ linked
                u, v = np.nonzero(linked)
                root = _join_up(root, rows[u], right[v])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)],
                                             names=["u", "v", "links"])
    return run


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding and label. Two vectors are linked if their
    labels are equal and the cosine of their angle is at least ``threshold``, which
    may be 0.98 or more. ``n_links`` counts the other rows linked to this one, ``component_id`` is
    the smallest vec_id that a chain of links leads to, and ``kept`` marks the vector
    with that id.

    A null or zero vector, one with a null or infinite component or NaN, and one without a
    label has no links. Vectors of different sizes are never linked. Repeated rows count
    as copies of each other, and different vectors under one vec_id as one vector with the links of
    all of them. Rows without a vec_id are returned with no links and a null
    component. Other columns are ignored; an empty table gives an empty one.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.xxhash64("label").alias("label_hash"),
        F.when(F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.xxhash64("label", "embedding")).alias("w1"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("w2"))
    usable = rows.filter("w1 is not null and embedding is not null")
    distinct = (usable.mapInArrow(_sketches, "vec_id long, w1 long, w2 long, s1 long, s2 long, cells array<long>")
                .groupBy("w1", "w2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                         F.first(F.struct("s1", "s2", "cells")).alias("sketch")).checkpoint())

    cells = distinct.select(F.explode("sketch.cells").alias("cell"), "id", "sketch.s1", "sketch.s2")
    hot = cells.groupBy("cell").agg(F.count("*").alias("size")).filter(F.col("size") > CELL_BLOCK).checkpoint()
    if hot.count() <= MOST_BROADCAST_CELLS:
        hot = F.broadcast(hot)
    likely = block_pairs(cells.join(hot, "cell", "left"), "cell", F.coalesce("size", F.lit(1)), CELL_BLOCK // 2,
                         own=False).mapInArrow(_close, "u long, v long")

    groups = connected_components(likely).select(F.col("node").alias("id"), "component").checkpoint()
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = (distinct.select("id", "w1", "w2", "copies").join(groups.join(sizes, "component"), "id")
               .join(usable.withColumnRenamed("vec_id", "id").dropDuplicates(["id", "w1", "w2"]), ["id", "w1", "w2"])
               # One vec_id may stand for vectors of several labels and sizes.
               .select("id", "copies", "size", "embedding",
                       F.xxhash64("component", "label_hash", F.size("embedding")).alias("part")))
    links = block_pairs(members, "part", F.col("size"), GROUP_BLOCK, own=True).mapInArrow(
        _verify(threshold), "u long, v long, links long").checkpoint()

    components = connected_components(links.filter("u != v").select("u", "v")).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("u").alias("id")).agg(F.sum("links").alias("links"))
    found = (distinct.select("w1", "w2", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
             .select("w1", "w2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "w1", "w2").join(found, ["w1", "w2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
