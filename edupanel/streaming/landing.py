"""Continuous queries over the files that land in a folder.

Progress and state of a query are kept in its checkpoint folder: after a stop it goes on behind the last
batch that it completed. A batch costs what its own rows cost, however many have landed before.

Each batch also has a fixed cost, for its state and its release. Batches are therefore filled up to a size: a
backlog in many small files takes as few of them as one in large files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


#: Bytes of the files in a batch.
BATCH_SIZE = 1 << 30


def landing_rows(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The rows of Parquet files as they land, the oldest files first; a batch reads up to `BATCH_SIZE`, or so many files."""
    limit = {"maxBytesPerTrigger": BATCH_SIZE} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(landing)


def start(writer: DataStreamWriter, state_dir: str, name: str, available_now: bool) -> StreamingQuery:
    """Start a query that stops once it has caught up, or one that looks for new files every minute."""
    writer = writer.option("checkpointLocation", os.path.join(state_dir, "progress", name))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
