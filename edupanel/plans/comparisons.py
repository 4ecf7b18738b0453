"""Fair comparisons: what remains of differences in scores once background, place and year are allowed for.

* School networks against state schools, with the part of the lead that goes with family background.
* Municipalities against what their participants' background predicts.
* A municipality's years against each other, as its transfers rise and fall.

Regressions on categories reduce the participants to a row for each combination, or add up the products of
a few columns, before anything reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.plans import exam, transfers
from edupanel.session import materialize
from edupanel.sources import tables as T

BASE_NETWORK = "Estadual"
BACKGROUND = ("renda_familiar", "escolaridade_mae")


# ---------------------------------------------------------------- school networks

def gap_decomposition_frame(cohort: DataFrame) -> DataFrame:
    """Each network's lead over state schools in a year, split over the background profiles that both have.

    ``composicao`` is the part due to different shares of the profiles, ``restante`` that within profiles.
    """
    rows = cohort.filter(F.col("nota_media_obj").isNotNull() & F.col(BACKGROUND[0]).isNotNull() & F.col(BACKGROUND[1]).isNotNull())
    cells = materialize(rows.groupBy("ano", "rede", *BACKGROUND).agg(F.count("*").alias("n"), F.avg("nota_media_obj").alias("m")))
    others = cells.filter(F.col("rede").isin(*cb.NETWORKS) & (F.col("rede") != BASE_NETWORK))
    base = cells.filter(F.col("rede") == BASE_NETWORK)

    def whole(part: DataFrame, mean: str, *keys: str) -> DataFrame:
        return part.groupBy("ano", *keys).agg(F.sum("n").alias(f"n_{mean}"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias(mean))

    leads = whole(others, "own", "rede").join(whole(base, "state"), "ano")
    common = others.join(base.select("ano", *BACKGROUND, F.col("n").alias("n0"), F.col("m").alias("m0")), ["ano", *BACKGROUND])

    def share(value: Column) -> tuple[Column, Column]:
        """Mean of a profile's value over the network's participants, and over those of state schools."""
        return F.sum(F.col("n") * value) / F.sum("n"), F.sum(F.col("n0") * value) / F.sum("n0")

    level, gap = share((F.col("m") + F.col("m0")) / 2), share(F.col("m") - F.col("m0"))
    parts = common.groupBy("ano", "rede").agg(F.sum("n").alias("comparaveis"), (level[0] - level[1]).alias("composicao"), ((gap[0] + gap[1]) / 2).alias("restante"))
    return leads.join(parts, ["ano", "rede"], "left").select(
        "ano", "rede", F.col("n_own").alias("participantes"), (F.col("own") - F.col("state")).alias("diferenca"),
        F.coalesce("comparaveis", F.lit(0)).cast("long").alias("comparaveis"), "composicao", "restante")


def network_gap_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return gap_decomposition_frame(exam.cohort(spark, root))


# ---------------------------------------------------------------- municipalities

def expected_scores(cells: DataFrame, factors: tuple[str, ...]) -> DataFrame:
    """``nota_esperada`` for each combination, the least-squares prediction from an intercept and an effect for each level of each factor.

    ``cells`` has a row for each combination of levels, with its rows ``n`` and their mean score ``m``; as the
    levels come from code books, these are few.
    """
    local = cells.collect()
    keys = [tuple(r[f] for f in factors) for r in local]
    levels = {(i, level): 1 + k for k, (i, level) in enumerate(sorted({(i, v) for key in keys for i, v in enumerate(key)}))}
    design = np.zeros((len(keys), 1 + len(levels)))
    design[:, 0] = 1
    for row, key in zip(design, keys):
        row[[levels[pair] for pair in enumerate(key)]] = 1
    weight = np.sqrt([r["n"] for r in local])
    effects = np.linalg.lstsq(design * weight[:, None], np.array([r["m"] for r in local]) * weight, rcond=None)[0]
    columns = ", ".join(f"{f} {cells.schema[f].dataType.simpleString()}" for f in factors)
    return cells.sparkSession.createDataFrame([(*key, float(e)) for key, e in zip(keys, design @ effects)], f"{columns}, nota_esperada double")


def value_added_frame(rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Mean and expected score of each school municipality, from rows with the factors and ``nota_media_obj``."""
    factors = ("ano", "rede", *BACKGROUND)
    rows = materialize(rows.dropna(subset=["co_municipio_esc", "nota_media_obj", *factors]).select("co_municipio_esc", "nota_media_obj", *factors))
    expected = expected_scores(rows.groupBy(*factors).agg(F.count("*").alias("n"), F.avg("nota_media_obj").alias("m")), factors)
    off = F.col("nota_media_obj") - F.col("nota_esperada")
    found = rows.join(F.broadcast(expected), list(factors)).groupBy("co_municipio_esc").agg(  # a row for each combination of codes
        F.count("*").alias("participantes"), F.avg("nota_media_obj").alias("nota_media"), F.avg("nota_esperada").alias("nota_esperada"),
        F.avg(off).alias("valor_agregado"), (F.stddev_samp(off) / F.sqrt(F.count("*"))).alias("erro_padrao"))
    names = municipalities.select(F.col("muni_code").alias("co_municipio_esc"), F.col("name").alias("nome"))
    return found.join(names, "co_municipio_esc", "left").select(
        "co_municipio_esc", "nome", "participantes", "nota_media", "nota_esperada", "valor_agregado", "erro_padrao")


def municipal_value_added(spark: SparkSession, root: str) -> DataFrame:
    """How far each municipality's participants are above or below what their background, network and year predict."""
    national = exam.curate_exam_frame(exam.load_raw_exam(spark, root), None)
    rows = national.withColumn("rede", F.try_element_at(cb.map_literal(cb.NETWORK_MODEL), F.col("tp_dependencia_adm_esc")))
    return value_added_frame(rows, T.read_table(spark, root, T.MUNICIPALITIES))


# ---------------------------------------------------------------- transfers over time

def within_effect(points: DataFrame, unit: str, period: str, x: str, y: str, weight: str) -> tuple[int, int, float | None, float | None]:
    """Weighted least squares of ``y`` on ``x`` with an effect for each ``unit`` and ``period``.

    Returns points, units, the coefficient of ``x`` and its standard error clustered by unit; both are null
    with fewer than two units or where the effects explain ``x`` in full. Unit effects are removed by taking
    weighted means off, so only the products of the few period columns are summed up. Units with a
    single point say nothing and are left out.
    """
    own = Window.partitionBy(unit)
    points = points.withColumn("_k", F.count("*").over(own)).filter("_k > 1")
    periods = sorted(r[0] for r in points.select(period).distinct().collect())  # years
    columns = {"_y": F.col(y), "_x": F.col(x), **{f"_p{i}": (F.col(period) == p).cast("double") for i, p in enumerate(periods)}}
    off = [(c - F.sum(c * F.col(weight)).over(own) / F.sum(weight).over(own)).alias(name) for name, c in columns.items()]
    centred = materialize(points.select(F.col(unit).alias("_u"), F.col(weight).cast("double").alias("_w"), *off))
    names = list(columns)
    products = [F.sum(F.col("_w") * F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    n, units, sums = centred.agg(F.count("*"), F.count_distinct("_u"), F.array(*products)).first()
    if units < 2:
        return n, units, None, None
    gram = np.zeros((len(names), len(names)))
    gram[np.triu_indices(len(names))] = sums
    gram = np.triu(gram) + np.triu(gram, 1).T
    on_periods = np.linalg.pinv(gram[2:, 2:], rcond=1e-10, hermitian=True) @ gram[2:, :2]  # of y and of x
    left = gram[:2, :2] - gram[:2, 2:] @ on_periods
    if left[1, 1] <= 1e-9 * max(gram[1, 1], 1e-300) or gram[1, 1] <= 1e-12:
        return n, units, None, None
    effect = float(left[0, 1] / left[1, 1])

    def residual(column: str, k: int) -> Column:
        return F.col(column) - sum((F.col(p) * float(b) for p, b in zip(names[2:], on_periods[:, k])), F.lit(0.0))

    u = residual("_x", 1)
    scores = centred.groupBy("_u").agg(F.sum(F.col("_w") * u * (residual("_y", 0) - effect * u)).alias("_s"))
    spread = scores.agg(F.sum(F.col("_s") ** 2)).first()[0]
    return n, units, effect, math.sqrt(units / (units - 1) * spread) / float(left[1, 1])


def funding_effect_panel(spark: SparkSession, root: str) -> DataFrame:
    """How a municipality's mean score moves with its own transfers of the same year and of one and two years before."""
    scores = exam.national_score_panel(spark, root).filter(F.col("media_objetiva").isNotNull())
    scores = materialize(scores.select(F.col("co_municipio_esc").alias("muni_code"), "ano", "participantes", "media_objetiva"))
    money = transfers.national_transfers_panel(spark, root).filter("total_geral > 0").select("muni_code", "ano", F.log("total_geral").alias("log_repasses"))
    rows = []
    for lag in (0, 1, 2):
        points = scores.join(money.withColumn("ano", F.col("ano") + lag), ["muni_code", "ano"])
        rows.append((lag, *within_effect(points, "muni_code", "ano", "log_repasses", "media_objetiva", "participantes")))
    return spark.createDataFrame(rows, "defasagem int, pontos long, municipios long, coeficiente double, erro_padrao double")
