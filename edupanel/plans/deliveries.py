"""Deliveries in drifting forms, brought into one table each.

* Application files differ in encoding, delimiter and column names; they become one table of text.
* Exam files are read under one declared schema; cells that don't fit it become null and are counted.
* Yearly exam tables whose columns and types have changed over time become one consolidated table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.plans.exam import EXAM_COLUMNS
from edupanel.session import scratch_path
from edupanel.sources.sinks import write_table
from edupanel.sources.text_files import cell, read_as_declared, read_text_files, unreadable_cells
from edupanel.sources.unions import union_relaxed

#: Columns of the application files with the names that they had over the years, the oldest first.
APPLICATION_NAMES = {
    "ano": ("ano", "nu_ano"),
    "municipio_candidato": ("municipio_candidato", "no_municipio_candidato"),
    "aprovado": ("aprovado", "st_aprovado"),
    "matricula": ("matricula", "st_matricula"),
    "nome_ies": ("nome_ies", "no_ies"),
    "nome_curso": ("nome_curso", "no_curso"),
}


def mixed_admission_table(spark: SparkSession, folder: str) -> DataFrame:
    """All applications in the delimited files below ``folder``, as text; repeats count once."""
    rows = read_text_files(spark, folder)
    columns = [cell(*names).alias(column) for column, names in APPLICATION_NAMES.items()]
    return rows.select(cell("application_id").try_cast("long").alias("application_id"), *columns).dropDuplicates(["application_id"])


def declared_exam_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exam rows from delimited files in folders ``source_file=<delivered name>``, under the declared schema.

    ``celulas_ruins`` counts a row's unreadable cells. Their number for each file and column is written to
    ``out_dir/unreadable``, next to the ``rows``; repeated rows count once.
    """
    out_dir = out_dir or scratch_path(spark, "exam_declared")
    rows = read_as_declared(read_text_files(spark, folder), EXAM_COLUMNS, keep=["source_file"])
    write_table(rows.dropDuplicates(["nu_inscricao", "source_file"]), os.path.join(out_dir, "rows"))
    rows = spark.read.parquet(os.path.join(out_dir, "rows"))
    write_table(unreadable_cells(rows), os.path.join(out_dir, "unreadable"))
    return rows.withColumn("celulas_ruins", F.size("unreadable")).drop("unreadable")


def consolidated_exam_table(spark: SparkSession, year_tables: list[str], out_dir: str | None = None) -> DataFrame:
    """Write the tables of single years, whose columns and types may differ, as one consolidated table."""
    out_dir = out_dir or scratch_path(spark, "exam_consolidated")
    write_table(union_relaxed([spark.read.parquet(path) for path in year_tables]), out_dir)
    return spark.read.parquet(out_dir)
