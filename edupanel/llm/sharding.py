"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.session import materialize


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int = 16) -> DataFrame:
    """Cut ``rows``, put in order, into ``shards`` runs whose total ``size`` is nearly equal.

    The rows are dealt into ranges of ``order``. Totals of the ranges give each range its offset in
    bytes and rows; running sums within the ranges do the rest, so no task sees more than one range.
    A row goes to the shard in which its middle byte falls: a shard misses its share by one row at
    most, and a group of rows that ``order`` holds together may go on in the next shard.

    Adds ``shard``, from 0, and ``slot``, the position in the shard without gaps from 0; they replace
    columns of these names. ``size`` must be positive; rows that agree in ``order`` and ``size`` may
    change places. An empty table stays empty. Columns that need not move along are better joined later.
    """
    ranged = rows.drop("shard", "slot").repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # Written once: the ranges are found by sampling, and the sums below must all see the same ones.
    ranged = materialize(ranged)
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_all_bytes"),
    )  # a row for each range
    within = Window.partitionBy("_range").orderBy(*order, size).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_bytes_before") + F.sum(size).over(within)
    placed = ranged.join(F.broadcast(offsets), "_range").select(
        *(F.col(c) for c in ranged.columns if c != "_range"),
        F.floor((2 * end - F.col(size)) * shards / (2 * F.col("_all_bytes"))).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_place"),
    )
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))  # a row for each shard
    return placed.join(F.broadcast(first), "shard").select(*(c for c in placed.columns if c not in ("shard", "_place")), "shard", (F.col("_place") - F.col("_first")).alias("slot"))
