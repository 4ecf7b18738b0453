"""A country of four municipalities, three of them in the study region, made up for the tests.

Few enough rows that every report can be worked out by hand.
"""

from __future__ import annotations

import datetime
import os

LANDED = datetime.datetime(2020, 1, 1)
PLACES = [(1, "Água Boa", True, 1), (2, "Pira", True, 2), (3, "São José", True, 3), (9, "Longe", False, None)]
CODES = {name: code for code, name, *_ in PLACES}


def participant(number, year, school, network, score, essay, father, mother, income, **other):
    """An exam row of a participant with the same score in all four tests."""
    place = next((n for n in CODES if n.upper() == school.upper()), None)
    return {
        "nu_inscricao": number, "nu_ano": year, "landed_at": LANDED, "source_file": f"microdados_exame_{year}/DADOS/MICRODADOS_EXAME_{year}_000.csv",
        "no_municipio_esc": school, "no_municipio_residencia": school, "no_municipio_prova": school, "co_municipio_esc": CODES.get(place),
        "tp_dependencia_adm_esc": network, "tp_escola": 3 if network == 4 else 2, "in_treineiro": 0, "tp_st_conclusao": 1, "tp_cor_raca": 1,
        **{f"tp_presenca_{t}": 1 for t in ("cn", "ch", "lc", "mt")}, **{f"nu_nota_{t}": score for t in ("cn", "ch", "lc", "mt")},
        "nu_nota_redacao": essay, "q001": father, "q002": mother, "q006": income, **other,
    }


FEDERAL, STATE, MUNICIPAL, PRIVATE = 1, 2, 3, 4
EXAM = [
    participant(1, 2015, "Água Boa", STATE, 500.0, 600.0, "A", "B", "A"),
    participant(1, 2015, "Água Boa", STATE, 500.0, 600.0, "A", "B", "A"),  # a copy
    participant(2, 2015, "ÁGUA BOA", PRIVATE, 700.0, 800.0, "F", "G", "Q"),
    participant(3, 2015, "PIRA", STATE, 600.0, 500.0, "E", "H", "C"),
    participant(4, 2016, "pira", MUNICIPAL, 400.0, 400.0, "C", "D", "B"),
    participant(5, 2016, "São José", FEDERAL, 800.0, 900.0, "D", None, "Z"),
    participant(6, 2016, "Pira", PRIVATE, 500.0, 500.0, "A", None, None, nu_nota_mt=None),
    participant(7, 2016, "Longe", STATE, 300.0, 300.0, "A", "A", "A", no_municipio_residencia="Pira"),  # lives in the region
    participant(8, 2016, "Longe", STATE, 300.0, 300.0, "A", "A", "A"),
    participant(9, 2016, "Pira", STATE, 900.0, 900.0, "A", "A", "A", in_treineiro=1),
    participant(10, 2016, "Pira", STATE, 900.0, 900.0, "A", "A", "A", tp_presenca_mt=0),
]


def application(number, file, place, approved, enrolled, course, code=None, text=None):
    early = "2019" not in file
    names = ("municipio_candidato", "aprovado", "matricula", "nome_curso", "nome_ies") if early else ("no_municipio_candidato", "st_aprovado", "st_matricula", "no_curso", "no_ies")
    return {"application_id": number, "source_file": file, "landed_at": LANDED, **dict(zip(names, (place, approved, enrolled, course, "U"))), "tp_cota": code, "ds_mod_concorrencia": text}


OLD, NEW, NO_YEAR = "selecao_2016_1_000.csv", "selecao_2019_1_000.csv", "selecao_chamada_extra_000.csv"
ADMISSIONS = [
    application(1, OLD, "Água Boa", "S", "EFETIVADA", "DIREITO", text="Candidatos da Lei 12.711"),
    application(2, OLD, "agua boa", "N", None, "Direito"),
    application(3, OLD, "PIRA\t", "1", "N", "Letras"),
    application(3, OLD, "PIRA\t", "1", "N", "Letras"),  # a copy
    application(4, NEW, "Pira", "SIM", "PENDENTE", "Letras", code=" l1"),
    application(5, NEW, "Pira", " s ", "SIM", "Letras ", text="Escolas públicas"),  # the file has codes, so the text doesn't count
    application(6, NEW, "Água Boa", "", "N", "Dança", code="A0"),
    application(7, NEW, "Longe", "S", "S", "Dança", code="L2"),
    application(8, NO_YEAR, "Pira", "S", "S", "Letras"),
]
SEATS = [(2016, "U", "Direito", "Leis", 4), (2019, "U", "Letras", "Línguas", 5), (2019, "U", "Física", "Ciências", 6)]

REPORTS = {
    "transferencias_2015_lote1_000.csv": ["Relatório", "Município;Tributo;Total", "Prefeitura Municipal de Água Boa;FUNDEB;R$ 1.000,00", ";FPM;500,00", "PREFEITURA DE PIRA;FPM;200,00", "Prefeitura de Longe;FPM;80,00"],
    "transferencias_2016_lote1_000.csv": ["Município;Tributo;Total", "Pira;FUNDEB;300,00", ";SUBTOTAL;-"],
    "transferencias_sem_data.csv": ["Município;Tributo;Total", "Pira;FUNDEB;7,00"],
}
GRANTS = {"convenios_000.csv": ["Convênios", "Exercício;Favorecido;Objeto;Total", "2015;Município de Agua Boa;obra;100,00", "2016;Consórcio Aspirante;obra;50,00", "s/d;Pira;obra;9,00", "Soma;;;159,00"]}


def _lines(files):
    numbered = [(file, i, line.encode("latin-1")) for file, lines in files.items() for i, line in enumerate(lines, 1)]
    return [{"line_id": i, "source_file": file, "line_no": n, "raw": bytearray(raw)} for i, (file, n, raw) in enumerate(numbered)]


def write(spark, folder: str, like: str) -> str:
    """Write the landed tables below ``folder``, with the columns of those in ``like``."""
    # Prices double in January 2016 and stay, so money of 2015 counts twice.
    months = [{"data": f"01/{m:02d}/{y}", "valor": "100.0" if (y, m) == (2016, 1) else "0.0"} for y in range(2015, 2025) for m in range(1, 13)]
    places = [{"muni_code": c, "name": n, "in_region": r, "region_order": o, "state_code": 1, "lat": float(c), "lon": -float(c)} for c, n, r, o in PLACES]
    seats = [dict(zip(("ano", "nome_ies", "nome_curso", "area", "vagas"), s)) for s in SEATS]
    tables = {"exam_records": EXAM, "admission_records": ADMISSIONS, "course_seats": seats, "municipalities": places, "inflation_monthly": months, "transfer_lines": _lines(REPORTS), "grant_lines": _lines(GRANTS)}
    for name, rows in tables.items():
        schema = spark.read.parquet(os.path.join(like, f"{name}.parquet")).schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
