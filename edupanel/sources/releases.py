"""Curated tables that are replaced in one step, whole or by periods.

New data is written aside, into a folder of its own. A release is a list of the folders that make up the
table; it is appended as one small file, and readers take the newest one. So a reader sees either the old
table or the new one, and a job that stops on the way leaves the old one in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PARTS = "release long, folder string, period string"


def _newest(spark: SparkSession, table: str) -> tuple[int, dict[str | None, str]]:
    """Number of the newest release and the folder of each of its periods; a row for each period."""
    try:
        releases = spark.read.schema(_PARTS).parquet(os.path.join(table, "releases"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    number = releases.agg(F.max("release")).first()[0]
    parts = releases.filter(F.col("release") == number).collect() if number else []
    return number or 0, {r["period"]: r["folder"] for r in parts if r["folder"]}


def release_table(df: DataFrame, table: str, period: str | None = None, periods: Iterable | None = None) -> None:
    """Make ``df`` the new content of ``table``, or of its chosen ``periods``.

    With ``period``, the table is stored by the values of that column. If ``periods`` are given, they are
    replaced by the rows of ``df``, which holds no others, and all others stay as they are; a chosen one
    without rows is gone afterwards. One job at a time may release a table.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    path = os.path.join(table, "data", f"folder={folder}")
    number, parts = _newest(spark, table)
    if period is None:
        df.write.parquet(path)
        parts = {None: folder}
    else:
        df.hint("rebalance", period).write.partitionBy(period).parquet(path)
        written = spark.read.schema(df.schema).parquet(path).select(F.col(period).cast("string")).distinct().collect()  # a row for each period
        chosen = None if periods is None else {str(p) for p in periods}
        kept = {} if chosen is None else {p: f for p, f in parts.items() if p not in chosen}
        parts = kept | {r[0]: folder for r in written}
    _append(spark, table, number + 1, parts)


def _append(spark: SparkSession, table: str, release: int, parts: dict[str | None, str]) -> None:
    """The switch: one file with all parts of the new release."""
    rows = [(release, f, p) for p, f in parts.items()] or [(release, None, None)]
    spark.createDataFrame(rows, _PARTS).coalesce(1).write.mode("append").parquet(os.path.join(table, "releases"))


def read_release(spark: SparkSession, table: str, schema: StructType | str, period: str | None = None) -> DataFrame:
    """The newest release of ``table``; without one, or if it is empty, a table without rows."""
    _, parts = _newest(spark, table)
    data = os.path.join(table, "data")
    paths = [os.path.join(data, f"folder={f}", *([f"{period}={p}"] if period else [])) for p, f in parts.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).drop("folder")
