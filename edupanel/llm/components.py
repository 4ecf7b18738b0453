"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.session import materialize


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give nodes joined by links the smallest of their labels; labels are positions of nodes."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link in ``a``, ``b``.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours and itself. The number of steps grows with the logarithm of the
    longest path, the links never get more, and minima are taken before the shuffle, so a node may have
    any number of links. Links with nulls and of a node to itself are left out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links = materialize(links)
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = materialize(tied.filter("a > b").distinct())
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
