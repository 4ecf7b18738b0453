"""Every report over a small made-up country, with results worked out by hand."""

import os

import numpy as np
import pytest

from edupanel.plans import access, exam
from tests import small_country

LOW, MIDDLE, HIGHER, TOP = access.BANDS
QUOTA, OPEN = "Lei de Cotas (Escola Pública)", "Ampla Concorrência / Outros"


@pytest.fixture(scope="module")
def country(spark, data_root, tmp_path_factory):
    return small_country.write(spark, str(tmp_path_factory.mktemp("country")), os.path.join(data_root, "sf0.001"))


def test_income_profile_has_every_label(spark, country):
    rows = exam.income_profile_by_network(spark, country).collect()
    assert len(rows) == 4 * 17
    assert {(r["rede"], r["renda_familiar"], r["n"], r["pct"]) for r in rows if r["n"]} == {
        ("Estadual", "Nenhuma renda", 1, 50.0), ("Estadual", "De 1 a 1,5 SM", 1, 50.0), ("Municipal", "Até 1 SM", 1, 100.0), ("Privada", "Mais de 20 SM", 1, 100.0)}


def test_access_rows(spark, country):
    rows = {r["nu_inscricao"]: (r["renda_cod"], r["categoria"], r["conjunto"]) for r in access.access_rows(spark, country).collect()}
    # Income labels in order: Até 1 SM, De 1 a 1,5 SM, Mais de 20 SM, Nenhuma renda, Z. A band of one row is all test.
    assert {k: v[:2] for k, v in rows.items()} == {1: (3, LOW), 2: (2, TOP), 3: (1, MIDDLE), 4: (0, LOW), 5: (4, TOP)}
    assert [sum(v[1:] == (band, "teste") for v in rows.values()) for band in (LOW, MIDDLE, TOP)] == [1, 1, 1]
