"""Edge cases of the column functions and operators on small rows built here."""

import math

import numpy as np
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.functions.money import clean_currency, dot_decimal_cell, zero_cell
from edupanel.functions.text import fold, report_name_key, truthy_flag, APPROVED_TEXTS, ENROLLED_TEXTS
from edupanel.operators import aggregates as agg
from edupanel.operators import models as M
from edupanel.operators.windows import forward_fill
from edupanel.plans.transfers import deflator_frame, price_levels_frame
from tests.conftest import same_rows


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_fold_accents_case_and_blanks(spark):
    composed, decomposed = "Nova Iguaçu", "Nova Iguaçu"
    df = one_col(spark, [composed + "\t", decomposed, "  nova iguaçu \n", None, "São João"])
    out = [r[0] for r in df.select(fold("x")).collect()]
    assert out == ["NOVA IGUACU", "NOVA IGUACU", "NOVA IGUACU", None, "SAO JOAO"]
    twice = [r[0] for r in df.select(fold(fold("x"))).collect()]
    assert twice == out


def test_report_name_key(spark):
    df = one_col(spark, ["Prefeitura de S. João de Meriti", "PREFEITURA  MUNICIPAL   DE Magé", "Sta. Rita", "Magé"])
    assert [r[0] for r in df.select(report_name_key("x")).collect()] == [
        "SAO JOAO DE MERITI", "MAGE", "SANTA RITA", "MAGE"]


def test_clean_currency_rule(spark):
    cells = ["R$ 1.234,56", "-R$ 5,00", "1234.56", "-", "", None, "abc", "(5,00)", "1,2,3", "n/d", "***", " 200,00 "]
    df = one_col(spark, cells)
    got = [float(r[0]) for r in df.select(clean_currency(F.col("x"))).collect()]
    assert got == [1234.56, -5.0, 123456.0, 0, 0, 0, 0, 0, 0, 0, 0, 200.0]
    zeros = [r[0] for r in df.select(zero_cell(F.col("x"))).collect()]
    assert zeros == [False, False, False, True, True, True, True, True, True, True, True, False]
    dots = [r[0] for r in df.select(dot_decimal_cell(F.col("x"))).collect()]
    assert dots == [False, False, True] + [False] * 9


def test_truthy_flags(spark):
    df = one_col(spark, ["sim", " S ", "TRUE", "1", "Sim", "NÃO", "0", "", None, "EFETIVADA"])
    approved = [r[0] for r in df.select(truthy_flag("x", APPROVED_TEXTS)).collect()]
    enrolled = [r[0] for r in df.select(truthy_flag("x", ENROLLED_TEXTS)).collect()]
    assert approved == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]
    assert enrolled == [1, 1, 1, 1, 1, 0, 0, 0, 0, 1]


def test_decode_codes_unknown_passes_through(spark):
    df = spark.createDataFrame([("b", 9), ("z", 1), (None, None)], "q string, r int")
    out = df.select(cb.decode_letter("q", cb.INCOME), cb.decode_number("r", cb.RACE)).collect()
    assert [tuple(r) for r in out] == [("Até 1 SM", "9"), ("z", "Branca"), (None, None)]


def test_access_bands_left_closed(spark):
    df = one_col(spark, [539.99, 540.0, 620.0, 700.0, None], "double")
    labels = [r[0] for r in df.select(cb.access_band("x")).collect()]
    assert labels == [cb.ACCESS_BANDS[0][2], cb.ACCESS_BANDS[1][2], cb.ACCESS_BANDS[2][2], cb.ACCESS_BANDS[3][2], None]


def test_midranks_share_ties(spark):
    df = one_col(spark, [10.0, 20.0, 20.0, 30.0], "double")
    got = {r["x"]: r["midrank"] for r in agg.midranks(df, "x").collect()}
    assert got == {10.0: 1.0, 20.0: 2.5, 30.0: 4.0}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 201)] + [7.5]
    df = spark.createDataFrame([("a" if i % 3 else "b", v) for i, v in enumerate(vals)], "g string, x double")
    got = {r["g"]: r for r in agg.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "med": 0.5}).collect()}
    for g in ("a", "b"):
        xs = np.array([v for i, v in enumerate(vals) if ("a" if i % 3 else "b") == g])
        assert math.isclose(got[g]["q1"], np.quantile(xs, 0.25))
        assert math.isclose(got[g]["med"], np.median(xs))
        assert got[g]["n"] == len(xs)


def test_central_tendency_example(spark):
    df = one_col(spark, [1.5, 2.5, 3.5, 4.5], "double")
    med = agg.exact_quantiles(df, [], "x", {"m": 0.5}).collect()[0]["m"]
    rounded = df.groupBy(F.rint("x").alias("r")).count()
    mode = rounded.select(F.max_by("r", F.struct(F.col("count"), -F.col("r")))).collect()[0][0]
    assert (med, mode) == (3.0, 2.0)


def test_mean_ci_single_value(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0), (2, 3.0)], "g int, x double")
    rows = {r["g"]: r for r in agg.mean_ci(df, ["g"], "x").collect()}
    assert rows[1]["media"] == 5.0 and rows[1]["erro_padrao"] is None and rows[1]["lim_inf"] is None
    assert math.isclose(rows[2]["erro_padrao"], math.sqrt(2.0) / math.sqrt(2))


def test_box_stats_against_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("k", v) for v in vals], "g string, x double")
    r = agg.box_stats(df, ["g"], "x").collect()[0]
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert r["bigode_inf"] == min(v for v in vals if v >= lo) and r["bigode_sup"] == max(v for v in vals if v <= hi)
    assert r["outliers"] == 1


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("b", 10.0)], "g string, x double")
    rows = {(r["g"], r["bin"]): r["n"] for r in agg.histogram(df, ["g"], "x", 10).collect()}
    assert rows == {("a", 1): 1, ("a", 6): 1, ("b", 10): 1}


def test_share_within_hidden_category_counts(spark):
    counts = spark.createDataFrame([("r", "A", 3), ("r", "Outros", 1)], "g string, c string, n long")
    rows = {r["c"]: r["pct"] for r in agg.share_within(counts, ["g"]).collect()}
    assert rows["A"] == 75.0


def test_forward_fill_across_chunks_and_files(spark):
    rows = [("f1", i, v) for i, v in enumerate(["A", None, None, "B", None, None, None], start=1)]
    rows += [("f2", 1, None), ("f2", 2, "C"), ("f2", 3, None)]
    df = spark.createDataFrame(rows, "file string, line int, v string")
    out = forward_fill(df, "v", ["file"], ["line"], "line", "filled", chunk_rows=2)
    got = {(r["file"], r["line"]): r["filled"] for r in out.collect()}
    assert [got[("f1", i)] for i in range(1, 8)] == ["A", "A", "A", "B", "B", "B", "B"]
    assert [got[("f2", i)] for i in range(1, 4)] == [None, "C", "C"]


def test_price_levels_and_deflator_example(spark):
    df = spark.createDataFrame([("01/12/2023", "0"), ("01/11/2024", "10"), ("01/12/2024", "10")], "data string, valor string")
    levels = [r["nivel"] for r in price_levels_frame(df).orderBy("mes_ref").collect()]
    assert np.allclose(levels, [1.0, 1.1, 1.21])
    factors = {r["ano"]: r["fator"] for r in deflator_frame(df).collect()}
    assert math.isclose(factors[2023], 1.21) and math.isclose(factors[2024], 1.21 / 1.155)


def test_hash_split_matches_reference_rule(spark):
    import hashlib
    df = spark.createDataFrame([(i, 2019) for i in range(200)], "k long, ano int")
    got = {r["k"]: r["conjunto"] for r in M.split_train_test(df, ["k", "ano"]).collect()}
    for k in range(200):
        h = int(hashlib.md5(f"42:{k}:2019".encode()).hexdigest()[:8], 16)
        assert got[k] == ("teste" if h < 0.2 * 2 ** 32 else "treino")


def test_stratified_split_brute_force(spark):
    import hashlib
    rows = [(i, 2020, "abc"[i % 3] if i % 7 else "a") for i in range(300)]
    df = spark.createDataFrame(rows, "k long, ano int, c string")
    got = {r["k"]: r["conjunto"] for r in M.split_stratified(df, "c", ["k", "ano"], "k", bucket_bits=4).collect()}
    for label in "abc":
        members = [k for k, _a, c in rows if c == label]
        h = {k: int(hashlib.md5(f"42:{k}:2020".encode()).hexdigest()[:8], 16) for k in members}
        ordered = sorted(members, key=lambda k: (h[k], k))
        cut = math.ceil(0.2 * len(members))
        assert {k for k in members if got[k] == "teste"} == set(ordered[:cut])


def test_design_dummies_unseen_level(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 5.0)], "cat string, v double")
    design = M.fit_design(train, ["v"], ["cat"])
    assert design.dummies["cat"] == ["b", "c"] and design.numeric["v"] == (3.0, math.sqrt(8 / 3))
    apply = spark.createDataFrame([("a", 1.0), ("c", 3.0), ("z", 5.0)], "cat string, v double")
    vecs = [r["features"].toArray().tolist() for r in design.transform(apply).collect()]
    assert [v[1:] for v in vecs] == [[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_same_rows_helper():
    assert same_rows([(1, 2.0)], [(1, 2.0 + 1e-12)])
