"""Score models, forests, clusterings and tests of significance against plain NumPy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from edupanel.operators.aggregates import density_curves
from edupanel.operators.models import hash_unit, split_stratified
from edupanel.plans import access, exam


def test_stratified_split_shuffles_no_rows(spark):
    rows = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") < 60, "small").alias("c"))
    split = split_stratified(rows, "c", ["k"], "k", bucket_bits=5)
    local = split.withColumn("h", hash_unit("k")).toPandas()
    for c, group in local.groupby("c"):
        first = group.sort_values(["h", "k"]).head(int(np.ceil(0.2 * len(group))))
        assert set(group.loc[group["conjunto"] == "teste", "k"]) == set(first["k"]), c
    assert set(local.loc[local["c"].isna(), "conjunto"]) == {"treino"}
    assert "SortMergeJoin" not in split._jdf.queryExecution().toString()


def plain_silhouette(x, label):
    away = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    scores = []
    for i, own in enumerate(label):
        same = label == own
        if same.sum() == 1:
            scores.append(0.0)
            continue
        a = away[i, same].sum() / (same.sum() - 1)
        b = min(away[i, label == c].mean() for c in set(label) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_access_reports(spark, monkeypatch):
    low, middle, *_ = access.BANDS
    pairs = [("Estadual", low, low)] * 6 + [("Estadual", low, middle)] * 2 + [("Privada", middle, middle)] * 3 + [("Privada", middle, low)]
    rows = spark.createDataFrame([(*p, "teste") for p in pairs], "rede string, categoria string, categoria_prevista string, conjunto string")
    monkeypatch.setattr(access, "predicted", lambda *_: rows)
    report = {r["classe"]: tuple(r)[1:] for r in access.access_classification_report(spark, "").collect()}
    f_low, f_middle = 2 * 6 / 15, 2 * 3 / 9
    assert report[low] == pytest.approx((6 / 7, 6 / 8, f_low, 8)) and report[middle] == pytest.approx((3 / 5, 3 / 4, f_middle, 4))
    assert report["accuracy"][2:] == pytest.approx((9 / 12, 12)) and report["macro avg"][2] == pytest.approx((f_low + f_middle) / 2)
    assert report["weighted avg"][2] == pytest.approx((8 * f_low + 4 * f_middle) / 12)
    outlook = {tuple(r)[:2]: tuple(r)[2:] for r in access.access_outlook(spark, "").collect()}
    assert len(outlook) == 8 and outlook["Estadual", middle] == (2, 8, 25.0) and outlook["Privada", low] == (1, 4, 25.0)
    assert {r[0]: tuple(r)[1:] for r in access.access_band_pivot(spark, "").collect()}[low] == (25.0, 75.0)


def test_densities(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(500, 80, 300), 1)
    found = density_curves(spark.createDataFrame([("a", float(v)) for v in values], "rede string, nota double"), "rede", "nota", points=50).orderBy("ponto").toPandas()
    quartiles = np.quantile(values, [0.25, 0.75])
    width = 0.9 * min(values.std(ddof=1), (quartiles[1] - quartiles[0]) / 1.34) * len(values) ** -0.2
    at = np.linspace(values.min(), values.max(), 50)
    exact = np.exp(-(((at[:, None] - values) / width) ** 2) / 2).sum(axis=1) / (len(values) * width * np.sqrt(2 * np.pi))
    assert found["densidade"].to_numpy() == pytest.approx(exact, rel=0.01, abs=1e-6)


def test_approximate_quantiles_keep_their_rank(spark, monkeypatch):
    scores = np.random.default_rng(1).permutation(20_000).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"co_municipio_esc": 1, "nota_media_obj": scores}))
    monkeypatch.setattr(exam, "load_raw_exam", lambda *_: rows)
    monkeypatch.setattr(exam, "curate_exam_frame", lambda raw, _: raw)
    found = exam.approx_score_quantiles(spark, "").first()
    for q in (10, 25, 50, 75, 90):
        assert abs(found[f"p{q}"] - q / 100 * 20_000) <= 200
