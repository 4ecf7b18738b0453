"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors on the unit sphere lie near each other when their cosine is high. Neighbouring vectors form
blocks, and each block is a cover tree: nested levels of nodes, whose radii halve from level to level.
Two trees are descended together. A pair of nodes whose distance exceeds both covering radii and the
greatest distance of a link holds no link and is dropped with everything below it; what reaches the
leaves is compared exactly. The roots are paired first, so blocks far apart never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.components import connected_components, join_labels
from edupanel.session import materialize

#: Vectors in a block, directions that decide which vectors are neighbours, and rows compared at once.
BLOCK, PIVOTS, ROWS = 4096, 64, 1024
#: A level stays in a tree if it has at most this part of the nodes of the one below.
USEFUL = 0.5
#: Points after which a level is given up if its nodes so far are too many for the points they cover.
TRIAL = 128
#: Added to bounds, for the rounding of distances.
SLACK = 1e-6


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def cover_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of a cover tree over unit vectors, from the root down to the points.

    A level is its nodes' positions in ``points``, their covering radii, and for each node its parent's
    place in the level above. Each level's nodes are also nodes of the next one.
    """
    n = len(points)
    nodes, owner = np.zeros(1, np.int64), np.zeros(n, np.int64)
    found = [(nodes, owner)]
    radius = 1.0
    while len(nodes) < n * USEFUL and radius > 1e-3:
        chosen, near = list(nodes), np.full(n, np.inf)
        owner = np.zeros(n, np.int64)
        k = 0
        while True:
            if k == len(chosen):
                far = np.flatnonzero(near > radius)
                if not len(far) or len(chosen) >= min(n, max(TRIAL, n - len(far))) * USEFUL:
                    break
                chosen.append(far[0])
            distance = _distances(points, points[chosen[k]][None])[:, 0]
            closer = distance < near
            near[closer], owner[closer] = distance[closer], k
            k += 1
        if (near > radius).any():
            break  # nearly every point would be a node of its own
        nodes = np.array(chosen)
        found.append((nodes, owner))
        radius /= 2
    found.append((np.arange(n), np.arange(n)))
    kept = [found[-1]]
    for level in reversed(found[:-1]):
        if len(level[0]) <= len(kept[0][0]) * USEFUL or len(level[0]) == 1 < len(kept[0][0]):
            kept.insert(0, level)
    levels, above = [], np.zeros(n, np.int64)
    for nodes, owner in kept:
        parent = above[nodes]
        # A node covers the points below it in the tree, which may have a nearer node elsewhere.
        owner = np.where(parent[owner] == above, owner, -1) if levels else owner
        for i in np.flatnonzero(owner < 0):
            own = np.flatnonzero(parent == above[i])
            owner[i] = own[_distances(points[i][None], points[nodes[own]])[0].argmin()]
        radii = np.zeros(len(nodes))
        if len(nodes) < n:
            np.maximum.at(radii, owner, np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[nodes[owner]]), 0)))
        levels.append((nodes, radii, parent))
        above = owner
    return levels


def linked_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of ``x`` and ``y`` with at least this cosine, found by dual traversal, a part at a time."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    left, right = cover_levels(x), cover_levels(y)
    depth = max(len(left), len(right))
    # The shallower tree waits at its root while the other one descends.
    left, right = ([levels[0]] + [(levels[0][0], levels[0][1], np.arange(len(levels[0][0])))] * (depth - len(levels)) + levels[1:] for levels in (left, right))
    alive = np.ones((1, 1), bool)
    for (a, ra, up_a), (b, rb, up_b) in zip(left[:-1], right[:-1], strict=True):
        alive = alive[np.ix_(up_a, up_b)]
        alive &= _distances(x[a], y[b]) <= ra[:, None] + rb + reach
        if not alive.any():
            return
    (_, _, up_a), (_, _, up_b) = left[-1], right[-1]
    for start in range(0, len(x), ROWS):
        above = alive[up_a[start : start + ROWS]]
        columns = np.flatnonzero(above.any(axis=0)[up_b])
        if len(columns):
            rows, found = np.nonzero(x[start : start + ROWS] @ y[columns].T >= cosine)
            yield rows + start, columns[found]


def _vectors(rows: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_vectors(rows: DataFrame, cosine: float = 0.9, vector: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns for each row ``id``, ``n_links`` (how many other rows it is linked to), ``component_id`` (the
    smallest id reached by links) and ``kept`` (true for that row). Vectors that are null, empty or zero, or
    hold a null or a number that isn't finite, link with nothing, and so do rows without id. Vectors of
    different length aren't compared. Equal vectors are compared once, and links inside a block are reduced
    to a forest where they are found, so large groups of copies stay small.
    """
    given = rows.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    distinct = materialize(given.filter(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    size, most = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of some fixed random directions; vectors of one cell are neighbours."""
        for batch in batches:
            cells = np.zeros(len(batch), np.int64)
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                pivots = np.random.default_rng(int(length)).normal(size=(PIVOTS, length))
                cells[same] = (_vectors(batch["vector"].take(pa.array(same))) @ pivots.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int32()), pa.array(cells)], names=[*batch.schema.names, "length", "cell"])

    id_type = given.schema["id"].dataType.simpleString()
    placed = distinct.mapInArrow(place, f"vector array<double>, first {id_type}, copies long, length int, cell long")
    wanted = max(1, -(-size // BLOCK))
    placed = materialize(placed.repartitionByRange(wanted, "length", "cell", "first").withColumn("block", F.spark_partition_id()))

    def root(key: tuple, block: pa.Table) -> pa.Table:
        x = _vectors(block["vector"].combine_chunks())
        centre = x.mean(axis=0)
        return pa.table({"block": [key[0]], "length": [key[1]], "centre": [centre.tolist()], "radius": [float(np.linalg.norm(x - centre, axis=1).max())]}, schema=pa.schema([("block", pa.int32()), ("length", pa.int32()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64())]))

    roots = materialize(placed.groupBy("block", "length").applyInArrow(root, "block int, length int, centre array<double>, radius double"))
    # One row for each block and length, a few thousandths of the vectors: pairs of roots are few.
    other = roots.select("length", *(F.col(c).alias(f"{c}_b") for c in ("block", "centre", "radius")))
    gap = F.sqrt(F.aggregate(F.zip_with("centre", "centre_b", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    pairs = roots.join(other, "length").filter((F.col("block") <= F.col("block_b")) & (gap <= F.col("radius") + F.col("radius_b") + reach))
    pairs = pairs.select("length", F.col("block").alias("a"), F.col("block_b").alias("b"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    met = placed.select("block", "length", "vector", "first", "copies").join(F.broadcast(sides) if wanted < 1000 else sides, ["block", "length"])

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        group = group.select(["block", "vector", "first", "copies"]).sort_by([("first", "ascending")]).combine_chunks()
        block, first, copies = group["block"].to_numpy(), group["first"], group["copies"].to_numpy()
        x = _vectors(group["vector"].combine_chunks())
        left, right = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
        links, labels = np.zeros(len(x), np.int64), np.arange(len(x))
        for a, b in linked_pairs(x[left], x[right], cosine):
            a, b = left[a], right[b]
            apart = a != b
            a, b = a[apart], b[apart]
            links += np.bincount(a, copies[b], len(x)).astype(np.int64)
            if key[1] != key[2]:
                links += np.bincount(b, copies[a], len(x)).astype(np.int64)
            join_labels(labels, a, b)
        touched = np.flatnonzero(links)
        return pa.table({"a": first.take(pa.array(touched)), "b": first.take(pa.array(labels[touched])), "links": links[touched]})

    linked = materialize(met.groupBy("length", "a", "b").applyInArrow(compare, f"a {id_type}, b {id_type}, links long")) if most else None
    found = distinct.select("vector", "first", "copies")
    if linked is None:
        found = found.select("vector", (F.col("copies") - 1).alias("n_links"), F.col("first").alias("component_id"))
    else:
        groups = connected_components(linked.select("a", "b"))
        counts = linked.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
        found = found.join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
        found = found.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    compared = given.filter(usable).join(found, "vector").select("id", "n_links", "component_id")
    alone = given.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return compared.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
