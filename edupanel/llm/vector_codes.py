"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks come from k-means (Lloyd's rounds) on whole numbers, so results are exact and don't depend
on how the rows are spread. Parts of vectors live with their entry: a table holds them dealt by position,
entry and a salt. In each round the owners sum up the parts that reside with them, and only the parts
whose nearest entry has changed move to another owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.session import materialize, scratch_path

#: Scaled components are kept within this size, so that squared distances fit a long.
LARGEST = 1 << 26


def _is_finite(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def _whole(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def _nearest(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``nearest``, the closest entry of each part's codebook (ties: the first), and its squared ``distance``."""
    norms = (codebooks**2).sum(axis=2)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"].flatten().to_numpy().astype(np.int64).reshape(len(batch), codebooks.shape[2])
            position = batch["position"].to_numpy()
            nearest, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                off = norms[p] - 2 * part[at] @ codebooks[p].T
                nearest[at] = off.argmin(axis=1)
                distance[at] = off.min(axis=1) + (part[at] ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(distance)], [*batch.schema.names, "nearest", "distance"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)
    return parts.mapInArrow(measured, f"{fields}, nearest int, distance long")


def _with_owner(parts: DataFrame) -> DataFrame:
    """Send parts to the owner of their position and entry; the salt gives a popular entry many owners."""
    owners = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition("position", "entry", F.pmod("_row", F.lit(owners)))


def _migrated(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with their nearest entries, where only those that change their entry are shuffled."""
    path = scratch_path(members.sparkSession, "members")
    found = _nearest(members, codebooks).drop("distance").withColumn("moves", F.col("nearest") != F.col("entry"))
    found.drop("entry").withColumnRenamed("nearest", "entry").write.partitionBy("moves").parquet(path)
    written = members.sparkSession.read.schema(f"{_PART}, moves boolean").parquet(path)
    return written.filter("not moves").drop("moves").unionByName(_with_owner(written.filter("moves").drop("moves")))


_PART = "_row long, position int, part array<int>, entry int"


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its members, rounded down; entries without members stay."""
    sums = [F.sum(F.col("part")[k]) for k in range(codebooks.shape[2])]
    codebooks = codebooks.copy()
    for position, entry, count, total in members.groupBy("position", "entry").agg(F.count("*"), F.array(*sums)).collect():  # a row for each entry
        codebooks[position, entry] = [x // count for x in total]
    return codebooks


def compress_vectors(vectors: DataFrame, vector: str = "embedding", id_col: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to, by part, entry and component.

    Components are multiplied by ``scale`` and rounded down, vectors cut into ``parts`` equal runs. The
    codebooks start as the parts of the ``entries`` vectors with the smallest ids and are improved ``rounds`` times.

    Returns the columns of ``vectors`` without the vector itself, ``code`` (two hexadecimal digits for the
    entry of each part) and ``error`` (the squared distances to these entries, summed up). Columns of these
    names are replaced. Vectors that are null or hold a null or a number that isn't finite are left out.
    Short vectors count as filled up with zeros, to the longest one and to equal parts. Components beyond
    ``LARGEST / scale`` count as that. Every row has its own code, also where ids repeat; rows without id
    come last. An empty table gives no rows and codebooks without entries.
    """
    rows = vectors.filter(_is_finite(vector)).withColumn("_whole", _whole(vector, scale))
    rows = materialize(rows.drop(vector, "code", "error", "_row").withColumn("_row", F.monotonically_increasing_id()))
    width = max(1, -(-(rows.agg(F.max(F.size("_whole"))).first()[0] or 0) // parts))
    first = [r[0] for r in rows.orderBy(F.col(id_col).asc_nulls_last(), "_row").limit(entries).select("_whole").collect()]
    codebooks = np.array([x + [0] * (parts * width - len(x)) for x in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    if not first:
        return rows.drop("_whole", "_row").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), codebooks

    cut = lambda p: F.transform(F.sequence(p * width, p * width + width - 1), lambda k: F.coalesce(F.get("_whole", k), F.lit(0)))
    cuts = rows.select("_row", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("position"), "_whole").select("_row", "position", cut(F.col("position")).alias("part"))
    members = materialize(_with_owner(_nearest(cuts, codebooks).drop("distance").withColumnRenamed("nearest", "entry")))
    for done in range(1, rounds + 1):
        before, codebooks = codebooks, _updated(members, codebooks)
        if (before == codebooks).all():  # nothing would change any more
            break
        if done < rounds:
            members = _migrated(members, codebooks)

    placed = F.sort_array(F.collect_list(F.struct("position", "nearest")))  # one for each part
    code = F.array_join(F.transform(placed, lambda x: F.format_string("%02x", x["nearest"])), "")
    codes = _nearest(members, codebooks).groupBy("_row").agg(code.alias("code"), F.sum("distance").alias("error"))
    return rows.drop("_whole").join(codes, "_row").drop("_row"), codebooks
