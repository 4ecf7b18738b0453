"""Order-dependent operators: forward fill within a file and running products over a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, value: str, partition: Sequence[str], order: Sequence[str],
                 position: str, out: str, chunk_rows: int = 100_000) -> DataFrame:
    """Fill nulls in ``value`` with the last non-null value above it within ``partition``.

    A single window per partition would put a whole file in one task, and one file may hold a
    large share of all lines. Instead rows are cut into chunks of ``chunk_rows`` consecutive
    positions: each chunk is filled by its own window, and a chunk that starts blank takes the carry
    (last non-null value) of the nearest earlier chunk, found on a table of one row per chunk.
    ``position`` is the integer column (for example the line number) that defines the chunks.
    """
    chunk = F.floor(F.col(position) / chunk_rows).cast("long")
    rows = df.withColumn("_chunk", chunk)
    keys = [*partition, "_chunk"]
    local = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.last(value, ignorenulls=True).over(local))
    order_struct = F.struct(*[F.col(c) for c in order])
    chunks = rows.groupBy(*keys).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_carry"))
    earlier = Window.partitionBy(*partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.last("_carry", ignorenulls=True).over(earlier)).drop("_carry")
    return (rows.join(chunks, keys, "inner")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_before")))
            .drop("_chunk", "_local", "_before"))


def running_product(df: DataFrame, factor: Column, order: str, out: str,
                    partition: Sequence[str] = ()) -> DataFrame:
    """Running product of ``factor`` in ``order`` (a chained index).

    Without ``partition`` the window is global; use it only on series bounded by the calendar
    (one row per month), never on row-level data.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.product(factor).over(w))
