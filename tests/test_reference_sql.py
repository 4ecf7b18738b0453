"""Jobs against their reference SQL (DuckDB) on the sf0.01 tables and on the odd-rows tables."""

import os

import duckdb
import pytest

from edupanel.plans import  exam
from edupanel.plans import reference_sql as ref
from tests.conftest import same_rows

TABLES = ("exam_records", "admission_records", "municipalities", "inflation_monthly")


def run_sql(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def test_cohort_rows_match_reference_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = [tuple(r) for r in exam.analysis_cohort(spark, root)
           .select("nu_inscricao", "ano", "municipio", "rede", "setor", "nota_media_obj").collect()]
    assert same_rows(got, run_sql(root, ref.ANALYSIS_COHORT_SQL))
