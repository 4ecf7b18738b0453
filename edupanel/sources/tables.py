"""Loading the landed tables of the study.

Every feed lands as one Parquet table named after its role under a common root folder. Reading
goes through here so the column projection and predicates of each job reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXAM = "exam_records"
ADMISSIONS = "admission_records"
TRANSFERS = "transfer_lines"
GRANTS = "grant_lines"
INFLATION = "inflation_monthly"
MUNICIPALITIES = "municipalities"
SEATS = "course_seats"
REGISTRATIONS = "application_registrations"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))
