"""Near-duplicate documents by circulant MinHash with exact confirmation.

A document is its set of word shingles. Two fixed permutations of the 64-bit numbers make its whole
signature: the first scatters the shingles, the second, shifted by one more place for each coordinate,
gives the order whose minimum is kept. Documents that agree in all coordinates of a band are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.components import connected_components, join_labels
from edupanel.llm.text_blocks import blocks, text_bytes, words_between
from edupanel.session import materialize

#: Two sets that share 80 % meet in one of the bands but for 3 cases in a million.
BANDS, ROWS = 24, 4
#: Sets of a family that are compared at once, and shingles in a matrix.
CHUNK, COLUMNS = 1024, 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * _B
    x = (x ^ x >> np.uint64(27)) * _C
    return x ^ x >> np.uint64(31)


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, rows = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    begins[rows[:-1][np.diff(rows) > 0]] = inside[1:-1][rows[:-1][np.diff(rows) > 0]]
    ends = inside[1:-1] & ~inside[2:]
    last = rows[1:][np.diff(rows) > 0] - 1
    ends[last] = inside[1:-1][last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    spans = np.empty(2 * len(begins) + (len(begins) == 0), np.int64)
    spans[0::2], spans[1::2] = (begins, ends) if len(begins) else ([0], [])
    found = words_between(data, spans).dictionary_encode()
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    words = distinct[found.indices.to_numpy()[::2]] if len(begins) else np.zeros(0, np.uint64)
    limits = np.searchsorted(begins, rows)
    joined = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        joined = _scatter(joined) + words[k : len(words) - width + 1 + k]
    out = []
    for start, stop in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        if stop - start >= width:
            out.append(np.unique(joined[start : stop - width + 1]))
        elif stop > start:
            short = words[start]
            for word in words[start + 1 : stop]:
                short = _scatter(short[None])[0] + word
            out.append(np.array([short ^ _A], np.uint64))
        else:
            out.append(words[:0])
    return out


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """A hash for each set (row) and band (column)."""
    sizes = np.array([len(s) for s in sets])
    keys = np.zeros((len(sets), BANDS), np.uint64)
    start = 0
    while start < len(sets):  # parts that stay in a core's cache
        stop = max(start + 1, int(np.searchsorted(np.cumsum(sizes[start:]), 1 << 14, side="right")) + start)
        part = np.flatnonzero(sizes[start:stop] > 0) + start
        if len(part):
            scattered = _scatter(np.concatenate([sets[i] for i in part]))
            first = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
            other = np.empty_like(scattered)
            for k in range(BANDS * ROWS):
                order = (scattered + np.uint64(k)) * _A
                np.right_shift(order, np.uint64(32), out=other)
                np.bitwise_xor(order, other, out=order)
                np.multiply(order, _C, out=order)
                band = k // ROWS
                keys[part, band] = _scatter(keys[part, band] + np.minimum.reduceat(order, first) + np.uint64(band))
        start = stop
    return keys


def signatures(docs: DataFrame, width: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Of each document: ``id``, ``n_shingles``, ``same`` (equal for equal sets, null for empty ones), ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 4 << 20):
            sets = _shingles(batch["text"], width)
            keys = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(_bands(sets).view(np.int64).ravel()))
            same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), keys], names=["id", "n_shingles", "same", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, same binary, bands array<long>")


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each set on the left (row) with each one on the right (column)."""
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    found = np.zeros((len(left), len(right)), np.float32)  # counts up to 2^24 are exact
    for start in range(0, len(common), COLUMNS):
        part = common[start : start + COLUMNS]
        sides = []
        for sets in (left, right):
            held = [s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], side="right")] for s in sets]
            row, value = np.repeat(np.arange(len(sets)), [len(h) for h in held]), np.concatenate(held)
            column = np.searchsorted(part, value)
            known = part[column] == value
            side = np.zeros((len(sets), len(part)), np.float32)
            side[row[known], column[known]] = 1
            sides.append(side)
        found += sides[0] @ sides[1].T
    return found


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` of their union, and group them.

    Returns ``id``, ``n_shingles``, ``component_id`` (the smallest id reached by links) and ``kept`` (true for that
    document), a row for each document. Words are separated by ASCII white space, and A-Z equal a-z. A
    text of fewer than ``width`` words is one shingle; one without words, or null, links with nothing. A
    document without id isn't linked, is kept and has no component. Rows that repeat an id are compared
    under that id, each with its own text.

    Equal sets are reduced to one first. Members of a bucket are tied to its smallest one, which splits
    the sets into families: every pair of candidates lies within a family. There all pairs are compared on
    their full sets by matrix products, so no pair is ever a row, and their links leave as a forest. Large
    families are cut into chunks, and each pair of chunks is a group of its own.
    """
    signed = materialize(signatures(docs, width, text, id_col))
    full = signed.filter("same is not null and id is not null")
    sets = materialize(full.groupBy("same").agg(F.min("id").alias("set_id"), F.any_value("bands").alias("bands")))
    entries = sets.select(F.col("set_id").alias("b"), F.posexplode("bands").alias("band", "key")).select("b", F.xxhash64("band", "key").alias("key"))
    heads = entries.groupBy("key").agg(F.min("b").alias("a"), F.count("*").alias("n")).filter("n > 1")
    families = connected_components(entries.join(heads, "key").select("a", "b"))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    members = materialize(families.join(sizes, "component"))
    lots = max(1, members.filter("chunks = 1").count() // CHUNK)
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    members = members.select("node", "component", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"), "chunks")
    small = F.col("chunks") == 1
    members = members.select(
        F.col("node").alias("id"),
        "component",
        "chunk",
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(lots))).otherwise(F.xxhash64("component", F.lit(1))).alias("lot"),
        F.least("chunk", "other").alias("left"),
        F.greatest("chunk", "other").alias("right"),
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def link(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
        names, chunks = group["id"].combine_chunks(), group["chunk"].to_numpy()
        shingles = [s for block in blocks(group.to_batches(), "text") for s in _shingles(block["text"], width)]
        counts = np.array([len(s) for s in shingles])
        family = group["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        labels, touched = np.arange(len(shingles)), np.zeros(len(shingles), bool)
        limits = [*np.flatnonzero(np.diff(family, prepend=-1)).tolist(), len(family)]
        for start, stop in zip(limits, limits[1:], strict=False):
            left, right = (np.flatnonzero(chunks[start:stop] == k.as_py()) + start for k in key[1:])
            if not len(left) or not len(right):
                continue
            both = shared_shingles([shingles[i] for i in left], [shingles[i] for i in right])
            a, b = np.nonzero(both * 100 >= percent * (counts[left][:, None] + counts[right] - both))
            a, b = left[a], right[b]
            join_labels(labels, a[a != b], b[a != b])
            touched[a[a != b]] = touched[b[a != b]] = True
        found = np.flatnonzero(touched)
        return pa.table({"a": names.take(pa.array(found)), "b": names.take(pa.array(labels[found]))})

    # A merge join at every size: the members grow with the documents, so they are never broadcast.
    groups = connected_components(rows.join(members.hint("merge"), "id").groupBy("lot", "left", "right").applyInArrow(link, f"a {id_type}, b {id_type}"))
    found = full.join(sets.select("same", "set_id"), "same").join(groups, F.col("set_id") == F.col("node"), "left")
    found = found.select("id", "n_shingles", F.coalesce("component", "set_id").alias("component_id"))
    alone = signed.filter("same is null or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
