"""Transfer reports in each layout; files, municipalities and amounts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from edupanel.plans import transfers as tr
from edupanel.sources import reports as R
from edupanel.sources.gazetteer import Region
from tests.conftest import close

MONTHS = "Janeiro;Fevereiro;Março;Abril;Maio;Junho;Julho;Agosto;Setembro;Outubro;Novembro;Dezembro"
ONES = ";".join(["1,00"] * 12)
REGION = Region(("ACU", "SAO BENTO"), ("Açu", "São Bento"))
FILES = {
    "total_2015.csv": ("latin-1", ["Relatório", f"Município;Tributo;{MONTHS};Total;TOTAL", f"Prefeitura Municipal de Açu;FUNDEB;{ONES};1.012,50;7,00",
                                   f";FPM;{ONES};R$ 100,00;7,00", f"S. Bento;FPM;{ONES};1234.56;7,00", f"Longe;FPM;{ONES};5,00;7,00"]),
    "months_2016.csv": ("utf-8-sig", [f"Município;Tributo;{MONTHS}", f"AÇU;Fundeb;{ONES}", ";FPM;2,00"]),
    "dated_2024.csv": ("utf-8", ["Prefeitura;Data;Valor", "Açu;12/2024;10,00", ";11/2024;20,00", "Açu;13/2024;40,00"]),
    "total.csv": ("utf-8", ["Município;Tributo;Total", "Açu;FPM;1,00"]),
    "none_2017.csv": ("utf-8", ["Açu;FPM;1,00"]),
    "early_2010.csv": ("utf-8", ["Município;Tributo;Total", "Açu;FPM;1,00"]),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i * 100 + n, name, n, bytearray(text.encode(code if n == 1 else code.removesuffix("-sig"))))
            for i, (name, (code, texts)) in enumerate(FILES.items()) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, raw binary")


def test_files_are_described_in_one_row(lines):
    found = {r["source_file"]: (r["ano"], r["header_line_no"], r["motivo"], r["encoding"]) for r in R.mandatory_files(lines).collect()}
    assert found == {"total_2015.csv": (2015, 2, None, R.LATIN1), "months_2016.csv": (2016, 1, None, R.UTF8),
                     "dated_2024.csv": (2024, 1, None, R.UTF8), "total.csv": (None, None, "sem ano", R.UTF8),
                     "none_2017.csv": (2017, None, "sem cabeçalho", R.UTF8), "early_2010.csv": (2010, None, "ano < 2011", R.UTF8)}


def test_totals_of_each_layout(lines):
    data = R.data_lines(lines, R.file_layouts(R.mandatory_files(lines)))
    found = {(r["municipio"], r["ano"]): (float(r["total_obrig"]), float(r["total_fundeb"])) for r in tr.mandatory_totals_frame(data, REGION).collect()}
    assert found == {("ACU", 2015): (1112.5, 1012.5), ("SAO BENTO", 2015): (123456.0, 0.0), ("ACU", 2016): (14.0, 12.0), ("ACU", 2024): (70.0, 0.0)}


def test_months_have_their_own_price_level(spark, lines):
    data = R.data_lines(lines, tr.monthly_layouts(R.file_layouts(R.mandatory_files(lines))))
    levels = spark.createDataFrame([(2024, 11, 1.0), (2024, 12, 1.5), (2016, 1, 0.5), (2025, 1, 9.0)], "ano int, mes int, nivel double")
    amounts = tr.monthly_amounts_frame(data, REGION).filter("municipio = 'ACU'")
    found = {(r["ano"], r["mes"]): (r["valor_nominal"], r["valor_real"]) for r in tr.deflate_months(amounts, levels).collect()}
    assert len(found) == 12 + 12 + 2
    assert found[2015, 3] == (2.0, 2.0) and found[2016, 1] == (3.0, 9.0) and found[2016, 2] == (1.0, 1.0)
    assert found[2024, 12] == (10.0, 10.0) and close(found[2024, 11][1], 30.0)


def test_repeated_headers_take_the_first_free_suffix(spark):
    names = spark.range(1).select(R.column_names(F.lit("a;A_1; a;b;A;b")).alias("names")).first()["names"]
    assert names == ["A", "A_1", "A_2", "B", "A_3", "B_1"]


def test_lines_are_not_shuffled_by_file(lines):
    data = R.data_lines(lines, R.file_layouts(R.mandatory_files(lines)))
    plan = data._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
