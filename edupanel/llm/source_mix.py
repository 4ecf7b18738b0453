"""Mixes of documents from several sources in wanted proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.session import materialize


def capped_targets(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """Add ``target``: what each source gives to a mix of ``share`` times the size of all sources.

    The mix is dealt out by ``weight``, but no source gives more than ``most_epochs`` times its ``size``.
    What a source can't give goes to the others by their weights, which may bring more of them to their
    limit; this is repeated until none is above it. A null weight counts as 0. If all reach their
    limits, the mix is smaller than wanted.
    """
    sources = materialize(sources.withColumn("weight", F.coalesce("weight", F.lit(0))))
    limit = F.col("size") * most_epochs
    level, full = 0.0, -1
    while True:
        is_full = limit < F.col("weight") * level
        wanted, given, weights, count = sources.agg(
            F.sum("size") * share, F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)
        ).first()
        if count == full or not weights:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))
        level, full = float(wanted - given) / float(weights), count


def mix_sources(rows: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: int = 2, id_col: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0) -> DataFrame:
    """How much of each document goes into a mix in which sources have the proportions of ``weights``.

    ``weights`` has one row per source with its ``weight``; sources without one give nothing. The targets of
    `capped_targets`, rounded, are met exactly: all documents of a source are repeated equally often, and
    those that come first in a random order once more, the last of them only in part. The order depends on
    ``seed`` and the document's id alone, so a new run gives the same mix.

    Adds ``source_size``, ``target`` (both of the whole source) and ``taken``, the size of all repetitions of the
    document; columns of these names are replaced. Rows without source are a source of their own, a null
    size counts as 0, and documents of size 0 are never taken. Rows that agree in id, source and size may
    change places. An empty table stays empty.
    """
    added = ["source_size", "target", "taken"]
    rows = rows.drop(*added).withColumns({size: F.coalesce(size, F.lit(0)).cast("long"), "_order": F.xxhash64(F.lit(seed), id_col)})
    # Written once: the ranges are found by sampling, and the sums below must all see the same ones.
    rows = materialize(rows.repartitionByRange(source, "_order", id_col).withColumn("_range", F.spark_partition_id()))
    parts = rows.groupBy("_range", F.col(source).alias("_source")).agg(F.sum(size).alias("_size"))
    parts = materialize(parts)

    totals = parts.groupBy("_source").agg(F.sum("_size").alias("size"))
    weights = weights.select(F.col(source).alias("_named"), "weight")
    targets = capped_targets(totals.join(weights, F.col("_source").eqNullSafe(F.col("_named")), "left").drop("_named"), share, most_epochs)
    targets = targets.select(F.col("_source").alias("_of"), F.col("size").alias("source_size"), "target")

    # A range holds a bounded number of rows, and a source meets each range once: no key is hot below.
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    parts = parts.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).select(F.col("_range").alias("_in"), "_source", "_before", "source_size", "target")
    within = Window.partitionBy("_range", source).orderBy("_order", id_col, size).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_end", F.sum(size).over(within))
    placed = placed.join(parts, (F.col("_range") == F.col("_in")) & F.col(source).eqNullSafe(F.col("_source")))
    target = F.round("target").cast("long")
    repeats = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    left = target - repeats * F.col("source_size") - F.col("_before") - F.col("_end") + F.col(size)
    taken = repeats * F.col(size) + F.greatest(F.lit(0), F.least(F.col(size), left))
    return placed.select(*(c for c in rows.columns if c not in ("_order", "_range")), "source_size", "target", taken.cast("long").alias("taken"))
