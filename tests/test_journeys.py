"""Applications linked to exam rows, on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edupanel.plans import exam, journeys
from tests.conftest import close

PEOPLE = "nu_inscricao long, ano int, municipio string, rede string, nota_media_obj double"


@pytest.fixture(scope="module")
def linked(spark):
    cohort = spark.createDataFrame([(1, 2015, "Vila", "Estadual", 500.0), (2, 2015, "Vila", "Privada", 700.0),
                                    (1, 2016, "Vila", "Estadual", 550.0), (3, 2015, "Vila", "Estadual", None)], PEOPLE)
    applications = spark.createDataFrame(
        [(10, 2016, 2015, "U", "DIREITO", 1, 0), (11, 2016, 2015, "U", "DIREITO", 1, 1), (12, 2016, 2015, "U", "DIREITO", 0, 0),
         (13, 2017, 2016, "U", "DIREITO", 1, 0), (14, 2016, 2015, "U", None, 1, 0), (15, 2016, 2015, "U", "LETRAS", 1, 0)],
        "application_id long, ano int, ano_exame int, nome_ies string, curso string, is_aprovado int, is_matriculado int")
    registrations = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 1), (13, 2), (14, None), (15, 3)],
                                          "application_id long, nu_inscricao long")
    return cohort, applications, journeys.participant_links(registrations)


def test_journey_counts_only_the_following_year(linked):
    rows = journeys.access_journey_frame(*linked).select("nu_inscricao", "ano", "candidaturas", "aprovacoes", "matriculas")
    assert sorted(map(tuple, rows.collect())) == [(1, 2015, 2, 1, 0), (1, 2016, 0, 0, 0), (2, 2015, 1, 1, 1), (3, 2015, 1, 1, 0)]


def test_network_panel_keeps_every_application(linked):
    found = {(r["ano"], r["rede"]): tuple(r)[2:] for r in journeys.network_approvals_frame(*linked).collect()}
    assert found == {(2016, "Estadual"): (3, 2, 2, 1.0), (2016, "Privada"): (1, 1, 1, 1.0),
                     (2016, "Sem vínculo"): (1, 1, None, None), (2017, "Sem vínculo"): (1, 1, None, None)}


def test_cutoffs(linked):
    cohort, applications, links = linked
    rows = journeys.cutoff_frame(cohort, applications.filter("is_aprovado = 1"), links).drop("faixa").collect()
    assert sorted(map(tuple, rows)) == [(2016, "U", "DIREITO", 2, 2, 500.0, 600.0), (2016, "U", "LETRAS", 1, 0, None, None),
                                        (2017, "U", "DIREITO", 1, 0, None, None)]


def test_odds_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(3)
    n = 200
    scores, essay = rng.normal(550, 80, n), rng.normal(600, 90, n)
    network, income = rng.choice(["Estadual", "Privada"], n), rng.choice(["A", "B", "C"], n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(scores - 550) / 80 - (network == "Privada")))).astype(int)
    rows = [(float(a), float(b), str(r), str(i), "x", int(t)) for a, b, r, i, t in zip(scores, essay, network, income, y)]
    df = spark.createDataFrame(rows, "nota_media_obj double, nu_nota_redacao double, rede string, renda_familiar string, escolaridade_mae string, aprovado int")
    x = np.column_stack([np.ones(n), (scores - scores.mean()) / scores.std(), (essay - essay.mean()) / essay.std(),
                         network == "Privada", income == "B", income == "C"]).astype(float)
    b, penalty = np.zeros(6), np.diag([0.0, 1, 1, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ b)
    found = {(r["variavel"], r["nivel"]): r["razao_chances"] for r in journeys.approval_odds(df).collect()}
    names = [("nota_media_obj", ""), ("nu_nota_redacao", ""), ("rede", "Privada"), ("renda_familiar", "B"), ("renda_familiar", "C")]
    assert found.keys() == set(names)
    assert all(close(found[name], float(np.exp(c)), rel=1e-5) for name, c in zip(names, b[1:]))
    assert journeys.approval_odds(df.withColumn("aprovado", F.lit(1))).count() == 0


def test_summary_for_each_choice(spark):
    scores = spark.createDataFrame([("Federal", 2015, 500.0), ("Federal", 2015, 500.2), ("Federal", 2016, 700.0), ("Privada", 2015, 600.0)],
                                   "rede string, ano int, nota_media_obj double")
    found = {(r["rede"], r["ano"]): tuple(r)[2:] for r in exam.score_summary_frame(scores).collect()}
    assert len(found) == 8  # every choice but Privada in 2016
    assert found["Todas", "Todos"][0] == 4 and close(found["Todas", "Todos"][1], 575.05)
    assert close(found["Todas", "Todos"][2], 550.1) and found["Todas", "Todos"][3] == 500.0
    assert found["Todas", "2015"][2] == 500.2 and found["Federal", "2016"] == (1, 700.0, 700.0, 700.0)
    assert exam.slice_by(scores, []).count() == 0
    assert exam.slice_by(scores, None, 2015).count() == 3
    assert exam.slice_by(scores, ["Federal"]).count() == 3


def test_extra_seats_go_by_score(spark):
    applications = [(i, 2016, 2015, "U", "DIREITO", 0, 0) for i in range(1, 9)] + [(20, 2016, 2015, "U", "DIREITO", 1, 0), (21, 2016, 2015, "U", "LETRAS", 0, 0)]
    table = spark.createDataFrame(applications, "application_id long, ano int, ano_exame int, nome_ies string, curso string, is_aprovado int, is_matriculado int")
    # Applications 1 and 2 have equal scores, 7 none, and 8 no participant.
    links = spark.createDataFrame([(i, i) for i in (*range(1, 8), 20, 21)], "application_id long, nu_inscricao long")
    scores = spark.createDataFrame([(i, 2015, s) for i, s in ((1, 600.0), (2, 600.0), (3, 700.0), (4, 500.0), (5, 650.0), (6, 400.0), (7, None), (20, 900.0), (21, 900.0))], PEOPLE.replace("municipio string, rede string, ", ""))
    seats = spark.createDataFrame([(2016, "U", "Direito ", 7), (2016, "U", "direito", 3)], "ano int, nome_ies string, nome_curso string, vagas int")
    found = journeys.extra_seats_frame(table, scores, links, seats)
    assert sorted(map(tuple, found.collect())) == [(1, 50), (2, 50), (3, 10), (4, 50), (5, 25)]


def exchanges(table):
    """Lines of the plan that tell how rows are dealt out by key."""
    return [line for line in table._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_extra_seats_shuffle_no_names(spark):
    # Application 1 has two participants and counts with the better score; offerings without a name match nothing.
    table = spark.createDataFrame([(1, 2016, 2015, "U", "DIREITO", 0), (2, 2016, 2015, "U", "DIREITO", 0), (3, 2016, 2015, None, "DIREITO", 0), (4, 2016, 2015, "U", None, 0)],
                                  "application_id long, ano int, ano_exame int, nome_ies string, curso string, is_aprovado int")
    links = spark.createDataFrame([(1, 1), (1, 5), (2, 2), (3, 3), (4, 4)], "application_id long, nu_inscricao long")
    scores = spark.createDataFrame([(i, 2015, s) for i, s in ((1, 400.0), (2, 500.0), (3, 900.0), (4, 900.0), (5, 600.0))], "nu_inscricao long, ano int, nota_media_obj double")
    seats = spark.createDataFrame([(2016, "U", "Direito", 4), (2016, None, "Direito", 40), (2016, "U", None, 40), (2017, "U", "Direito", None)], "ano int, nome_ies string, nome_curso string, vagas int")
    found = journeys.extra_seats_frame(table, scores, links, seats)
    assert exchanges(found) and not any("nome_ies" in line for line in exchanges(found))
    assert sorted(map(tuple, found.collect())) == [(1, 25), (2, 50)]


def test_expansions_add_to_the_funnel(spark):
    micro = spark.createDataFrame([(1, "Vila", 2016, 0, 0), (2, "Vila", 2016, 0, 0), (3, "Vila", 2016, 1, 1), (4, "Vila", 2016, 0, 0), (5, "Açu", 2017, 1, 0)],
                                  "application_id long, municipio_candidato string, ano int, is_aprovado int, is_matriculado int")
    taken = spark.createDataFrame([(1, 10), (2, 50), (9, 10)], "application_id long, expansao int")
    rows = journeys.expansion_panel(micro, taken).collect()
    assert sorted(map(tuple, rows)) == [("Açu", 2017, e, 1, 1, 0, 1.0) for e in (10, 25, 50)] + [
        ("Vila", 2016, 10, 4, 1, 1, 0.5), ("Vila", 2016, 25, 4, 1, 1, 0.5), ("Vila", 2016, 50, 4, 1, 2, 0.75)]
    assert journeys.expansion_panel(micro.limit(0), taken).count() == 0
