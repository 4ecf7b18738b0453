"""Deliveries in drifting forms; the files are made up for the tests."""

import itertools
import os

from edupanel.plans import deliveries, exam
from edupanel.sources import text_files
from edupanel.sources.text_files import declare, describe_text_files, read_as_declared, unreadable_cells
from edupanel.sources.unions import common_type, union_relaxed

APPLICATIONS = [
    {"application_id": "1", "ano": "2015", "municipio_candidato": " São\tJosé ", "aprovado": "S", "nome_curso": 'Letras; "Inglês" | noite'},
    {"application_id": "2", "ano": "2015", "municipio_candidato": "ção", "aprovado": "", "nome_curso": "duas\nlinhas"},
    {"application_id": "3", "nu_ano": "2019", "no_municipio_candidato": "Ibirapé", "st_aprovado": "N", "no_curso": "Física"},
]


def write(path, rows, names, delimiter, encoding, mark=b""):
    def quoted(value):
        return '"' + value.replace('"', '""') + '"' if set(value) & set(';|"\n') else value

    lines = [delimiter.join(names)] + [delimiter.join(quoted(r.get(n.lower(), "")) for n in names) for r in rows]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(mark + "\n".join(lines).encode(encoding) + b"\n")


def test_form_of_the_files_does_not_change_the_applications(spark, tmp_path):
    results = []
    forms = itertools.product([";", "|"], ["utf-8", "latin-1"], [str.lower, str.upper], [False, True])
    for i, (delimiter, encoding, case, backwards) in enumerate(list(forms)[::3]):
        folder = str(tmp_path / str(i))
        for part, rows in (("old 1", APPLICATIONS[:2]), ("new", APPLICATIONS[2:]), ("again", APPLICATIONS[2:])):
            names = [case(n) for n in sorted({n for r in rows for n in r}, reverse=backwards)]
            write(f"{folder}/{part}.csv", rows, names, delimiter, encoding, b"\xef\xbb\xbf" if encoding == "utf-8" and i % 2 else b"")
        results.append(sorted(map(tuple, deliveries.mixed_admission_table(spark, folder).collect())))
    assert results[0] == [(1, "2015", " São\tJosé ", "S", None, None, 'Letras; "Inglês" | noite'), (2, "2015", "ção", None, None, None, "duas\nlinhas"), (3, "2019", "Ibirapé", "N", None, None, "Física")]
    assert all(r == results[0] for r in results)


def test_files_of_many_kinds_are_read_alike_in_few_scans(spark, tmp_path, monkeypatch):
    for i, row in enumerate(APPLICATIONS):
        write(f"{tmp_path}/{i}.csv", [row], list(row), ";|"[i % 2], "latin-1")
    scans = lambda table: table._jdf.queryExecution().optimizedPlan().toString().count("Relation [_c")
    by_kind = deliveries.mixed_admission_table(spark, str(tmp_path))
    # The values' places are known before any row is read, so that none is looked up.
    assert scans(by_kind) == 3 and "array_position" not in by_kind._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(text_files, "MOST_SCANS", 2)
    together = deliveries.mixed_admission_table(spark, str(tmp_path))
    assert scans(together) == 2 and sorted(map(tuple, together.collect())) == sorted(map(tuple, by_kind.collect()))
    assert by_kind.count() == 3


def test_encoding_is_judged_on_the_whole_file(spark, tmp_path):
    rows = [{"a": "x" * 50, "b": "y"}] * 2000
    write(str(tmp_path / "latin.csv"), [*rows, {"a": "ã", "b": ""}], ["a", "b"], "|", "latin-1")
    write(str(tmp_path / "plain.csv"), rows, ["a", "b"], ";", "latin-1")
    found = {os.path.basename(r["path"]): (r["encoding"], r["delimiter"], r["names"]) for r in describe_text_files(spark, str(tmp_path)).collect()}
    assert found == {"latin.csv": ("ISO-8859-1", "|", ["a", "b"]), "plain.csv": ("UTF-8", ";", ["a", "b"])}


def test_declared_schema_of_text_files(spark, tmp_path):
    first, second = "microdados_exame_2015%2Fa.csv", "microdados_exame_2018%2Fb.csv"
    write(f"{tmp_path}/in/source_file={first}/x.csv", [{"nu_inscricao": "1", "tp_escola": "#", "nu_ano": "2015", "nu_nota_mt": "n/d"}, {"nu_inscricao": "2", "tp_escola": "2", "nu_ano": "", "nu_nota_mt": "512.5"}],
          ["nu_inscricao", "tp_escola", "nu_ano", "nu_nota_mt"], ";", "latin-1")
    write(f"{tmp_path}/in/source_file={second}/x.csv", [{"nu_inscricao": "3", "tp_escola": "99999999999", "q006": "b"}] * 2, ["q006", "tp_escola", "nu_inscricao"], ";", "latin-1")
    out = str(tmp_path / "out")
    rows = deliveries.declared_exam_table(spark, str(tmp_path / "in"), out)
    found = sorted(map(tuple, rows.select("nu_inscricao", "nu_ano", "tp_escola", "nu_nota_mt", "q006", "celulas_ruins").collect()))
    # A missing year comes from the file's name; an empty one is null.
    assert found == [(1, 2015, None, None, None, 2), (2, None, 2, 512.5, None, 0), (3, 2018, None, None, "b", 1)]
    counts = {(r["source_file"][17:21], r["coluna"]): r["celulas"] for r in spark.read.parquet(f"{out}/unreadable").collect()}
    assert counts == {("2015", "tp_escola"): 1, ("2015", "nu_nota_mt"): 1, ("2018", "tp_escola"): 1}


def test_declared_schema_of_landed_tables(spark):
    table = spark.createDataFrame([(1, "7", "f1", 1.5), (2, "x", "f1", 2.5), (3, "", "f2", None)], "id int, n string, source_file string, other double")
    rows = read_as_declared(table, declare("id long, n int, other double, gone string"), keep=["source_file"])
    assert [f.dataType.simpleString() for f in rows.schema] == ["string", "bigint", "int", "double", "string", "array<string>"]
    assert [r["n"] for r in rows.orderBy("id").collect()] == [7, None, None]
    assert [tuple(r) for r in unreadable_cells(rows).collect()] == [("f1", "n", 1)]


def test_bad_cells_of_landed_exam_rows_become_null(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{root}/exam_records.parquet")
    spoilt = raw.selectExpr("* except (nu_nota_mt)", "if(nu_inscricao % 5 = 0, 'n/d', cast(nu_nota_mt as string)) as nu_nota_mt")
    spoilt.write.parquet(str(tmp_path / "exam_records.parquet"))
    os.symlink(f"{root}/municipalities.parquet", tmp_path / "municipalities.parquet")
    rows = exam.curate_exam(spark, str(tmp_path), str(tmp_path / "out"))
    clean = {r["nu_inscricao"]: r["nota_media_obj"] for r in exam.curate_exam_frame(raw, exam.load_region_of(spark, root)).collect()}
    assert {r["nu_inscricao"]: r["nota_media_obj"] for r in rows.collect()} == {k: None if k % 5 == 0 else v for k, v in clean.items()}
    assert spark.read.parquet(str(tmp_path / "out/unreadable")).selectExpr("sum(celulas)").first()[0] == raw.filter("nu_inscricao % 5 = 0").count()


def test_types_widen_and_no_order_matters(spark):
    tables = [spark.createDataFrame([(3, 1)], "a int, b int"), spark.createDataFrame([(2.5, "x")], "b double, a string"), spark.createDataFrame([(4, 7)], "c long, b long")]
    results = set()
    for order in itertools.permutations(tables):
        for backwards in (False, True):
            whole = union_relaxed([t.select(*t.columns[:: -1 if backwards else 1]) for t in order])
            results.add(str(sorted(map(str, whole.select("a", "b", "c").collect()))))
    assert results == {str(sorted(["Row(a='3', b=1.0, c=None)", "Row(a='x', b=2.5, c=None)", "Row(a=None, b=7.0, c=4)"]))}


def test_common_types(spark):
    kinds = spark.sql("select 1Y a, 1 b, 1L c, 1.5F d, 1.5D e, 'x' f, date'2020-01-01' g, timestamp'2020-01-01' h, true i").schema
    common = lambda names: common_type([kinds[n].dataType for n in names]).simpleString()
    assert [common(n) for n in ("ab", "bc", "cd", "de", "bf", "gh", "gb", "ii", "ib")] == ["int", "bigint", "double", "double", "string", "timestamp", "string", "boolean", "string"]
