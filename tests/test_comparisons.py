"""Comparisons that allow for background, place and time, against plain least squares."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edupanel.plans import admissions, comparisons, exam, results
from edupanel.session import share_results
from edupanel.sources.gazetteer import Region


def test_gap_over_common_profiles(spark):
    rows = [(2015, "Estadual", "low", "x", 400.0)] * 3 + [(2015, "Estadual", "high", "x", 500.0)] + [(2015, "Estadual", "own", "x", 900.0)]
    rows += [(2015, "Privada", "low", "x", 450.0), (2015, "Privada", "high", "x", 600.0), (2015, "Privada", "rare", "x", 1000.0), (2015, "Municipal", "none", "y", 300.0)]
    rows += [(2015, "Privada", None, "x", 1.0), (2016, "Federal", "low", "x", 700.0), (2015, "Não informado", "low", "x", 1.0)]
    found = {r["rede"]: tuple(r)[2:] for r in comparisons.gap_decomposition_frame(spark.createDataFrame(rows, "ano int, rede string, renda_familiar string, escolaridade_mae string, nota_media_obj double")).collect()}
    # State schools: 2600 / 5 = 520. Shares of the common profiles are 1/2 and 1/2 against 3/4 and 1/4.
    mix, rest = -0.25 * (450 + 400) / 2 + 0.25 * (600 + 500) / 2, (50 * 1.25 + 100 * 0.75) / 2
    assert found == {"Privada": pytest.approx((3, 2050 / 3 - 520, 2, mix, rest)), "Municipal": (1, -220.0, 0, None, None)}
    assert mix + rest == pytest.approx((450 + 600) / 2 - (3 * 400 + 500) / 4)


def test_value_added_equals_least_squares_on_rows(spark):
    rng = np.random.default_rng(5)
    n = 600
    rows = pd.DataFrame({"co_municipio_esc": rng.choice([1, 2, 3], n), "ano": rng.choice([2015, 2016], n), "rede": rng.choice(["A", "B"], n),
                         "renda_familiar": rng.choice(["p", "q", "r"], n), "escolaridade_mae": rng.choice(["s", "t"], n), "nota_media_obj": rng.normal(500, 50, n)})
    rows.loc[0, "co_municipio_esc"] = 7  # a single participant with an unknown code
    places = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "muni_code long, name string")
    found = comparisons.value_added_frame(spark.createDataFrame(rows), places).toPandas().set_index("co_municipio_esc").sort_index()
    design = pd.get_dummies(rows[["ano", "rede", "renda_familiar", "escolaridade_mae"]].astype(str)).assign(one=1).to_numpy(float)
    rows["e"] = design @ np.linalg.lstsq(design, rows["nota_media_obj"], rcond=None)[0]
    rows["off"] = rows["nota_media_obj"] - rows["e"]
    plain = rows.groupby("co_municipio_esc").agg(n=("e", "size"), e=("e", "mean"), off=("off", "mean"), s=("off", "sem"))
    assert found["nome"].tolist() == ["One", "Two", "Three", None]
    for column, expected in (("participantes", "n"), ("nota_esperada", "e"), ("valor_agregado", "off")):
        assert found[column].to_numpy() == pytest.approx(plain[expected].to_numpy(), abs=1e-6)
    assert found["erro_padrao"].to_numpy() == pytest.approx(plain["s"].to_numpy(), nan_ok=True)
    assert (found["valor_agregado"] * found["participantes"]).sum() == pytest.approx(0, abs=1e-6)


def test_effect_within_units_equals_dummy_regression(spark):
    rng = np.random.default_rng(6)
    points = pd.DataFrame([(u, p) for u in range(30) for p in range(2013, 2020) if rng.random() < 0.6], columns=["u", "p"])
    points["x"], points["w"] = rng.normal(15, 1, len(points)) + points["u"] / 9, rng.integers(1, 50, len(points))
    points["y"] = 3 * points["x"] + points["u"] + (points["p"] - 2013) ** 2 + rng.normal(size=len(points))
    found = comparisons.within_effect(spark.createDataFrame(points), "u", "p", "x", "y", "w")
    points = points[points.groupby("u")["u"].transform("size") > 1].reset_index(drop=True)
    effects = pd.get_dummies(points[["u", "p"]].astype(str)).to_numpy(float)
    root = np.sqrt(points["w"].to_numpy(float))[:, None]
    fit = lambda a, b: a @ np.linalg.lstsq(a * root, b * root[:, 0], rcond=None)[0]
    whole = np.column_stack([points["x"], effects])
    e, u = points["y"] - fit(whole, points["y"].to_numpy()), points["x"] - fit(effects, points["x"].to_numpy())
    units, bread = points["u"].nunique(), (points["w"] * u**2).sum()
    error = np.sqrt(units / (units - 1) * ((points["w"] * u * e).groupby(points["u"]).sum() ** 2).sum()) / bread
    assert found == pytest.approx((len(points), units, (points["w"] * u * points["y"]).sum() / bread, error))
    # A value that never changes within a unit has no effect to find; neither have units of one point.
    still = spark.createDataFrame(points.assign(x=points["u"] * 1.5))
    assert comparisons.within_effect(still, "u", "p", "x", "y", "w")[2:] == (None, None)
    assert comparisons.within_effect(still.dropDuplicates(["u"]), "u", "p", "x", "y", "w") == (0, 0, None, None)


def test_editions_of_the_funnel(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    raw, region = admissions.load(spark, root)
    found = admissions.admission_panel_releases(spark, root, range(2015, 2020), str(tmp_path)).collect()
    before = {}
    for edition in range(2015, 2020):
        start = datetime.datetime(edition, 1, 1, tzinfo=datetime.timezone.utc)
        panel = admissions.funnel_panel(admissions.regional_applications(raw.filter(F.col("landed_at") < F.lit(start)), region)).collect()
        now = {tuple(r)[:2]: tuple(r)[2:5] for r in panel}
        expected = {k: (*v, v[0] - before.get(k, (0,))[0], "novo" if k not in before else "igual" if before[k] == v else "revisto") for k, v in now.items()}
        assert {tuple(r)[1:3]: tuple(r)[3:] for r in found if r["edicao"] == edition} == expected
        before = now
    assert before


def test_saved_results_are_read_back_alike(spark, monkeypatch):
    # Texts made up for the test, with what a delimited file may trip over.
    def texts(spark, _):
        return spark.createDataFrame([(' a;"b" ', 1.1, None), ("", None, 2), ("é\n", 3e-300, 3)], "t string, x double, n int")

    monkeypatch.setattr(results, "REPORTS", (texts,))
    assert tuple(results.write_result_tables(spark, "").drop("caminho").first()) == ("texts", 3, 3, True)


def test_reports_saved_together_curate_once(spark, monkeypatch):
    calls = []
    for module, name in ((exam, "curate_exam_frame"), (admissions, "regional_applications")):
        monkeypatch.setattr(module, name, lambda *_, name=name: calls.append(name) or spark.range(3))
    for module, name in ((exam, "load_raw_exam"), (exam, "load_region_of")):
        monkeypatch.setattr(module, name, lambda *_: None)
    monkeypatch.setattr(admissions, "load", lambda *_: (None, None))
    with share_results():
        tables = [step(spark, "") for step in (exam.regional_exam, admissions.region_microdata) * 2]
    assert [t.count() for t in tables] == [3] * 4 and calls == ["curate_exam_frame", "regional_applications"]


def test_region_finds_the_first_name_in_list_order(spark):
    region = Region(("PIRA", "ASPIRA"), ("Pira", "Aspira"))
    rows = spark.createDataFrame([("ASPIRANTE",), ("NADA",), (None,)], "t string")
    assert [r[0] for r in rows.select(region.first_contained(F.col("t"))).collect()] == ["PIRA", None, None]
