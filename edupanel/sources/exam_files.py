"""Delimited exam deliveries: typed scans and recovery of files with unbalanced quotes.

Exam files are Latin-1, ``;``-separated, with a header. A stray double quote at the start of a
cell makes a CSV parser read to the end of the line, so the row loses its later columns and is
flagged as malformed. Such files are found from the malformed-row flag of a first scan (a manifest
of file names) and read again with quoting disabled; leftover quote characters at the edges of
text cells are then removed, and every row goes through the same curation as any other delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edupanel.session import materialize

CORRUPT = "_corrupt_record"


def scan_exam_csv(spark: SparkSession, paths: Sequence[str], schema: StructType, quoting: bool = True,
                  encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed scan; unparsable cells become null and malformed rows are flagged in ``_corrupt_record``.

    ``source_file`` comes from folders named ``source_file=...``, else it is the file's path.
    """
    with_flag = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    reader = (spark.read.schema(with_flag).option("header", True).option("sep", ";")
              .option("encoding", encoding).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("columnNameOfCorruptRecord", CORRUPT))
    if not quoting:
        reader = reader.option("quote", "")
    df = reader.csv(list(paths))
    df = df.withColumn("_path", F.col("_metadata.file_path"))
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_path"))
    if not quoting:
        text = [f.name for f in schema.fields if isinstance(f.dataType, StringType) and f.name != "source_file"]
        df = df.withColumns({c: F.regexp_replace(F.col(c), r'^"+|"+$', "") for c in text})
    return df


def recover_unquoted(spark: SparkSession, paths: Sequence[str], schema: StructType,
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """All rows of ``paths``: files with malformed rows are re-read with quoting disabled."""
    # Written once, as a row is only flagged where all of its columns are read.
    first = materialize(scan_exam_csv(spark, paths, schema, encoding=encoding))
    broken = sorted(r[0] for r in first.filter(F.col(CORRUPT).isNotNull()).select("_path").distinct().collect())  # names of files
    good = first.filter(~F.col("_path").isin(*broken)) if broken else first
    fixed = scan_exam_csv(spark, paths, schema, quoting=False, encoding=encoding).filter(F.col("_path").isin(*broken))
    return good.drop(CORRUPT, "_path").unionByName(fixed.drop(CORRUPT, "_path"))
