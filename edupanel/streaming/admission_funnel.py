"""Keep the municipality-by-year application funnel current as application files land.

The query remembers which applications it has counted, so repeats count once even when their copies land
in different batches, and adds new ones to the funnel of their year, however late they come. The
funnel, a row for each municipality and year, is released anew after each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edupanel.plans import admissions as adm
from edupanel.sources.gazetteer import Region
from edupanel.sources.releases import read_release, release_table
from edupanel.streaming.landing import landing_rows, start

PANEL = "municipio_candidato string, ano int, total_candidatos long, total_aprovados long, total_matriculados long, taxa_aprovacao double"


def start_admission_stream(spark: SparkSession, landing: str, schema: StructType, region: Region, state_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the query; with ``available_now`` it stops when it has read all files in ``landing``."""
    panel = adm.funnel_panel(adm.regional_applications(landing_rows(spark, landing, schema, files_per_batch), region))
    writer = panel.writeStream.outputMode("complete").foreachBatch(lambda rows, _: release_table(rows, os.path.join(state_dir, "panel")))
    return start(writer, state_dir, "panel", available_now)


def current_panel(spark: SparkSession, state_dir: str) -> DataFrame:
    """The funnel as of the files read so far."""
    return read_release(spark, os.path.join(state_dir, "panel"), PANEL)
