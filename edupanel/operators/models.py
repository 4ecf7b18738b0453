"""Model building blocks on Spark MLlib, with reproducible splits and explicit encodings.

* Splits hash a stable row key (MD5 of ``seed:key``), so membership does not depend on partitioning
  or row order and is reproducible in any SQL engine.
* Encodings are fitted on training rows only: a z-score (population deviation, scale 1 for a constant
  column) and one dummy per level except the first in code-point order; unseen levels are all zeros.
  Dummies are plain expressions, so the design matrix is built inside the scan stage.
* Ridge regression uses MLlib's normal-equation solver: the Gram matrix is aggregated across the
  cluster and only the p×p system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.session import materialize

TWO_POW_32 = 4294967296.0


def hash_unit(*parts: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of MD5 of ``seed:part1:part2...`` as an unsigned integer."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                                                for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_train_test(df: DataFrame, keys: Sequence[str], test: float = 0.2, seed: int = 42,
                     out: str = "conjunto") -> DataFrame:
    """'teste' when the row's hash falls below ``test * 2^32``, else 'treino'."""
    h = hash_unit(*keys, seed=seed)
    return df.withColumn(out, F.when(h < test * TWO_POW_32, F.lit("teste")).otherwise(F.lit("treino")))


def split_stratified(df: DataFrame, label: str, keys: Sequence[str], tiebreak: str, test: float = 0.2,
                     seed: int = 42, out: str = "conjunto", bucket_bits: int = 16) -> DataFrame:
    """Per class, the first ``ceil(test * class size)`` rows in (hash, tiebreak) order are 'teste'.

    Each class has a last test row, found in three counts that get finer: by the upper ``bucket_bits`` of
    the hash, by the whole hash within that bucket, and by the tiebreak within that hash. Rows are then only
    compared with it, so neither a class nor the table is sorted, joined or shuffled. A row without
    class is 'treino'.
    """
    hashed = hash_unit(*keys, seed=seed)
    # Narrow keys, to be counted three times.
    rows = materialize(df.filter(F.col(label).isNotNull()).select(F.col(label).alias("_class"), hashed.alias("_h"), F.col(tiebreak).alias("_t")))
    rows = rows.withColumn("_b", F.shiftright("_h", 32 - bucket_bits))
    needed = rows.groupBy("_class").agg(F.ceil(F.lit(test) * F.count("*")).alias("_need"))
    for step in ("_b", "_h", "_t"):
        counts = rows.groupBy("_class", step).agg(F.count("*").alias("_c"))
        upto = F.sum("_c").over(Window.partitionBy("_class").orderBy(step))
        ends = counts.withColumn("_upto", upto).join(needed, "_class").filter((F.col("_upto") >= F.col("_need")) & (F.col("_upto") - F.col("_c") < F.col("_need")))
        needed = materialize(ends.select("_class", F.col(step).alias(f"_last{step}"), *(c for c in needed.columns if c.startswith("_last")),
                                         (F.col("_need") - F.col("_upto") + F.col("_c")).alias("_need")))
        rows = rows.join(F.broadcast(needed.select(F.col("_class").alias("_k"), F.col(f"_last{step}"))), F.col("_class") == F.col("_k"))  # a row for each class
        rows = rows.filter(F.col(step) == F.col(f"_last{step}")).select("_class", "_h", "_b", "_t")
    last = F.broadcast(needed.select(F.col("_class").alias("_k"), F.struct(F.col("_last_h").alias("h"), F.col("_last_t").alias("t")).alias("_last")))
    placed = df.withColumn("_place", F.struct(hashed.alias("h"), F.col(tiebreak).alias("t"))).join(last, F.col(label) == F.col("_k"), "left")
    is_test = F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False))
    return placed.withColumn(out, F.when(is_test, F.lit("teste")).otherwise(F.lit("treino"))).drop("_place", "_k", "_last")


@dataclass
class Design:
    """Fitted encoding: numeric scalings and dummy levels, in feature order."""

    numeric: dict[str, tuple[float, float]] = field(default_factory=dict)
    dummies: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = [f"z_{c}" for c in self.numeric]
        for c, levels in self.dummies.items():
            names += [f"{c}={lvl}" for lvl in levels]
        return names

    def columns(self) -> list[Column]:
        cols = [((F.col(c) - mean) / scale).alias(f"z_{c}") for c, (mean, scale) in self.numeric.items()]
        for c, levels in self.dummies.items():
            cols += [F.when(F.col(c) == lvl, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}={lvl}") for lvl in levels]
        return cols

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        encoded = df.select("*", *self.columns())
        return VectorAssembler(inputCols=self.feature_names, outputCol=out).transform(encoded) \
            .drop(*self.feature_names)

    def rows(self) -> list[tuple]:
        out = [(c, "numerica", None, mean, scale) for c, (mean, scale) in self.numeric.items()]
        for c, levels in self.dummies.items():
            out += [(c, "dummy", lvl, None, None) for lvl in levels]
        return out


def fit_design(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Design:
    """Fit scalings (population deviation; 1 when 0) and dummy levels on training rows only.

    Only one row of moments and the distinct levels of each category reach the driver.
    """
    design = Design()
    if numeric:
        m = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).collect()[0]
        for c in numeric:
            s = m[f"s_{c}"]
            design.numeric[c] = (float(m[f"m_{c}"]), float(s) if s else 1.0)
    for c in categorical:
        levels = sorted(r[0] for r in train.select(c).distinct().collect() if r[0] is not None)
        design.dummies[c] = levels[1:]
    return design


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, R² (against the scored rows' own mean), RMSE and MAE in one pass."""
    err = F.col(label) - F.col(prediction)
    stats = scored.select(err.alias("_e"), F.col(label).alias("_y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_e") ** 2).alias("_sse"), F.avg(F.abs("_e")).alias("mae"),
        F.var_pop("_y").alias("_vy"))
    return stats.select(
        F.col("n").cast("long"),
        (1 - F.try_divide(F.col("_sse"), F.col("_vy") * F.col("n"))).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae")
