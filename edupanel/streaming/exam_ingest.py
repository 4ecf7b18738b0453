"""Keep the curated exam table current as exam files land.

Which rows of a year count depends on the whole year: ``.txt`` files count only if no ``.csv`` file has
come, and practice takers are told by a flag that some years lack. A late file can change that for rows
that landed long before. Two queries therefore run side by side: one keeps these facts for each year, the
other stores every row that could count, once, with the rules it meets. The curated table is the
stored rows under the facts known so far; nothing stored is ever rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edupanel.plans import exam
from edupanel.sources.gazetteer import Region
from edupanel.sources.releases import read_release, release_table
from edupanel.streaming.landing import landing_rows, start

#: What a stored row meets besides the rules that hold for every year.
RULES = ["_csv", "_by_flag", "_by_stage"]


def start_exam_stream(spark: SparkSession, landing: str, schema: StructType, region: Region, state_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries; with ``available_now`` they stop when they have read all files in ``landing``."""
    rows = exam.candidate_rows(landing_rows(spark, landing, schema, files_per_batch))
    years = exam.flags_by_kind(rows).writeStream.outputMode("complete").foreachBatch(
        lambda facts, _: release_table(facts, os.path.join(state_dir, "years")))

    could_count = rows.withColumns({"_by_flag": exam.no_practice_by_flag(), "_by_stage": exam.no_practice_by_stage()}).filter(
        exam.all_present() & exam.in_region_any(region) & (F.col("_by_flag") | F.col("_by_stage")))
    once = could_count.dropDuplicates(["nu_inscricao", "ano", *RULES])
    stored = exam.curated_columns(once, *RULES).writeStream.format("parquet").partitionBy("ano").option("path", os.path.join(state_dir, "rows"))
    return [start(years, state_dir, "years", available_now), start(stored, state_dir, "rows", available_now)]


def current_exam_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The curated exam table as of the files read so far."""
    facts = read_release(spark, os.path.join(state_dir, "years"), "ano int, _csv boolean, _flag boolean")
    rows = exam.with_year_rules(spark.read.parquet(os.path.join(state_dir, "rows")), facts)
    kept = rows.filter(F.when(F.col("_year_has_flag"), F.col("_by_flag")).otherwise(F.col("_by_stage")))
    return kept.dropDuplicates(["nu_inscricao", "ano"]).select(*exam.CURATED_COLUMNS)
