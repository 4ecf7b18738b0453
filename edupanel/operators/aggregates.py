"""Group statistics that stay exact at national scale.

Exact quantiles and ranks never buffer a group's raw rows in one task. They work on *value counts*
(one row per group and distinct value, built with a map-side combined aggregate), whose size is
bounded by the resolution of the measured value rather than by the number of rows, so a municipality
holding a third of all participants costs no more than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy and DuckDB's ``round_even`` do."""
    scale = float(10 ** digits)
    return F.rint(col * scale) / scale


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per (keys, value) with its multiplicity ``_cnt``; null values are dropped."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def _with_positions(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``_upto`` (values <= this one) and ``_n`` (group size) to value counts."""
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return counts.withColumn("_upto", F.sum("_cnt").over(running)).withColumn("_n", F.sum("_cnt").over(whole))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
                    counts: DataFrame | None = None) -> DataFrame:
    """Continuous percentiles per group (linear interpolation at position ``p * (n - 1)``).

    Returns keys, ``n`` and one column per entry of ``probs``.
    """
    vc = _with_positions(counts if counts is not None else value_counts(df, keys, value), keys, value)
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_upto") > lo_idx, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_upto") > hi_idx, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo_idx).alias(f"_{name}_frac"))
    out = vc.groupBy(*keys).agg(*aggs)
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo + frac * (hi - lo))
    return out.select(*keys, F.col("n").cast("long").alias("n"), *probs.keys())


def midranks(df: DataFrame, value: str, keys: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Average rank of every distinct value (ties share the mean of their positions).

    Works on value counts. Values are first cut into ``buckets`` equal-width ranges; bucket sizes
    give each bucket's rank offset, so the running count is a window per (keys, bucket) instead of
    one window over the whole table. Returns keys, value, ``_cnt`` and ``midrank``.
    """
    vc = value_counts(df, keys, value)
    if keys:
        stats = vc.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        vc = vc.join(stats, list(keys), "inner")
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo, hi = vc.select(F.min(value)).scalar(), vc.select(F.max(value)).scalar()
    width = (hi - lo) / buckets
    bucket = F.when(width > 0, F.least(F.floor((F.col(value) - lo) / width), F.lit(buckets - 1))) \
        .otherwise(F.lit(0)).cast("int")
    vc = vc.withColumn("_bucket", bucket).drop("_lo", "_hi")
    sizes = vc.groupBy(*keys, "_bucket").agg(F.sum("_cnt").alias("_bsize"))
    offset_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_bsize").over(offset_w), F.lit(0))).drop("_bsize")
    running = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        vc.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn("_upto", F.col("_offset") + F.sum("_cnt").over(running))
        .withColumn("midrank", F.col("_upto") - (F.col("_cnt") - 1) / 2.0)
    )
    return ranked.select(*keys, value, "_cnt", "midrank")


def mean_ci(df: DataFrame, keys: Sequence[str], value: str, z: float = 1.96) -> DataFrame:
    """Mean, standard error (sample deviation / sqrt(n)) and the normal interval mean ± z·SE."""
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("media"),
        (F.stddev_samp(value) / F.sqrt(F.count(value))).alias("erro_padrao"),
    )
    return (agg.withColumn("lim_inf", F.col("media") - z * F.col("erro_padrao"))
            .withColumn("lim_sup", F.col("media") + z * F.col("erro_padrao")))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    vc = value_counts(df, keys, value)
    q = exact_quantiles(df, keys, value, {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, counts=vc)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        vc.join(q, list(keys), "inner")
        .groupBy(*keys)
        .agg(F.min(F.when(F.col(value) >= low, F.col(value))).alias("bigode_inf"),
             F.max(F.when(F.col(value) <= high, F.col(value))).alias("bigode_sup"))
    )
    out = vc.join(q, list(keys), "inner").join(whiskers, list(keys), "inner")
    outside = (F.col(value) < F.col("bigode_inf")) | (F.col(value) > F.col("bigode_sup"))
    return out.groupBy(*keys, "n", "q1", "mediana", "q3", "bigode_inf", "bigode_sup").agg(
        F.sum(F.when(outside, F.col("_cnt")).otherwise(0)).cast("long").alias("outliers"))


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int) -> DataFrame:
    """Counts on ``bins`` equal-width bins over the overall [min, max], shared by every group.

    The maximum falls in the last bin; when min = max every value is in bin 1. The overall range is
    a scalar subquery, so no join to a one-row table is needed.
    """
    vals = df.filter(F.col(value).isNotNull())
    lo = vals.select(F.min(value)).scalar()
    hi = vals.select(F.max(value)).scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - lo) / width) + 1, F.lit(bins))).cast("int")
    counted = vals.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        *keys, "bin",
        (lo + (F.col("bin") - 1) * width).alias("limite_inf"),
        (lo + F.col("bin") * width).alias("limite_sup"),
        "n",
    )


def density_curves(df: DataFrame, key: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``points`` over the overall range.

    Bandwidth: Silverman's rule ``0.9 * min(sd, iqr / 1.34) * n^(-1/5)`` (the deviation alone when that
    minimum is 0); groups with fewer than two values are skipped, and equal values alone have no density (null). The kernel sum runs over value
    counts, so its cost is (distinct values × grid points), exact and independent of row count.
    """
    vals = df.filter(F.col(value).isNotNull())
    lo = vals.select(F.min(value)).scalar()
    hi = vals.select(F.max(value)).scalar()
    vc = value_counts(vals, [key], value)
    quart = exact_quantiles(vals, [key], value, {"_q1": 0.25, "_q3": 0.75}, counts=vc)
    moments = vals.groupBy(key).agg(F.stddev_samp(value).alias("_sd"))
    spread = F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / 1.34)
    spread = F.when(spread == 0, F.col("_sd")).otherwise(spread)
    bw = (quart.join(moments, key, "inner").filter(F.col("n") >= 2)
          .select(key, "n", (0.9 * spread * F.pow(F.col("n").cast("double"), -0.2)).alias("_h")))
    step = (hi - lo) / (points - 1)
    grid = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("ponto")
    kernel = vc.join(bw, key, "inner").select(key, value, "_cnt", "n", "_h", grid)
    x = lo + (F.col("ponto") - 1) * step
    u = F.try_divide(x - F.col(value), F.col("_h"))
    phi = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    dens = kernel.groupBy(key, "ponto", "n", "_h").agg(F.sum(F.col("_cnt") * phi).alias("_s"))
    return dens.select(key, F.col("ponto").cast("int").alias("ponto"), x.alias("x"),
                       F.try_divide(F.col("_s"), F.col("n") * F.col("_h")).alias("densidade"))


def share_within(counts: DataFrame, group: Sequence[str], n: str = "n", digits: int = 1) -> DataFrame:
    """Percent of each row's count within its group, rounded half to even.

    The window runs over already aggregated rows (groups × categories), never over raw rows.
    """
    total = F.sum(n).over(Window.partitionBy(*group))
    return counts.withColumn("pct", round_half_even(100.0 * F.col(n) / total, digits))


def group_extremes(df: DataFrame, key: str, value: str) -> DataFrame:
    """Overall mean with the best and worst group means (ties to the first key) and their gap."""
    vals = df.filter(F.col(value).isNotNull())
    means = vals.groupBy(key).agg(F.avg(value).alias("_m"))
    best = F.min(F.struct((-F.col("_m")).alias("k"), F.col(key).alias("name")))
    worst = F.min(F.struct(F.col("_m").alias("k"), F.col(key).alias("name")))
    ext = means.agg(best.alias("_best"), worst.alias("_worst"))
    overall = vals.select(F.avg(value)).scalar()
    return ext.select(
        overall.alias("media_geral"),
        F.col("_best.name").alias("melhor_municipio"), (-F.col("_best.k")).alias("melhor_media"),
        F.col("_worst.name").alias("pior_municipio"), F.col("_worst.k").alias("pior_media"),
        ((-F.col("_best.k")) - F.col("_worst.k")).alias("diferenca"),
    )
