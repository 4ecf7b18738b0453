"""Delimited text files as they are delivered: encoding, delimiter, column names and order may differ.

One pass over the lines describes every file: whether all of its bytes are valid UTF-8 (else it is
Latin-1), its delimiter and its column names. The files are then parsed together, a scan for all that
are alike in these, and cells are found by the names in their own file's header. Values may hold
delimiters, quotes and line breaks inside double quotes; for that, a file is parsed by one task, so
large deliveries should come in several files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.text import strip_blanks
from edupanel.session import materialize
from edupanel.sources.reports import LATIN1, UTF8

#: Possible delimiters; the one most frequent in the header wins, the first of equals.
DELIMITERS = (";", "|", ",", "\t")


#: With more kinds of files than this, a scan takes all that share encoding and delimiter, and names are looked up for each row.
MOST_SCANS = 64


def describe_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``: ``path``, ``encoding``, ``delimiter`` and ``names``, its column names in lower case."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"))
    files = lines.groupBy("path").agg(
        F.when(F.bool_and(F.is_valid_utf8("value")), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.min_by("value", F.when(F.col("_block") == 0, F.col("_place"))).alias("_top"))
    header = F.when(F.col("encoding") == UTF8, F.regexp_replace("_top", r"^\x{FEFF}", "")).otherwise(F.decode(F.col("_top").cast("binary"), LATIN1))
    count = lambda d: F.length("_header") - F.length(F.replace("_header", F.lit(d)))
    found = F.array_max(F.array(*[F.struct(count(d).alias("n"), F.lit(-i).alias("first"), F.lit(d).alias("d")) for i, d in enumerate(DELIMITERS)]))
    files = files.withColumn("_header", header).withColumn("delimiter", found["d"])
    names = F.split("_header", F.concat(F.lit("\\Q"), "delimiter", F.lit("\\E")))
    clean = F.transform(names, lambda n: F.lower(strip_blanks(F.regexp_replace(strip_blanks(n), '^"|"$', ""))))
    return files.select("path", "encoding", "delimiter", clean.alias("names"))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``: the ``cells`` of each as text, its file's ``names``, and the columns that folder names give.

    `cell` finds a value by name. Header lines are no records.
    """
    files = materialize(describe_text_files(spark, folder))
    found = files.collect()  # as many rows as Spark's own list of the files
    by_header = len({(encoding, delimiter, *names) for _, encoding, delimiter, names in found}) <= MOST_SCANS
    alike, width = defaultdict(list), 0
    for path, encoding, delimiter, names in found:
        alike[encoding, delimiter, tuple(names) if by_header else ()].append(unquote(path))
        width = max(width, len(names))
    if not alike:
        return spark.createDataFrame([], "path string, cells array<string>, names array<string>")
    columns = [f"_c{i}" for i in range(width)]

    def scan(encoding: str, delimiter: str, names: tuple[str, ...], paths: list[str]) -> DataFrame:
        reader = spark.read.schema(", ".join(f"{c} string" for c in columns)).options(
            basePath=folder, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', encoding=encoding, sep=delimiter)
        rows = reader.csv(paths)
        known = [F.array(*map(F.lit, names)).alias("names")] if by_header else []
        return rows.select(F.col("_metadata.file_path").alias("path"), F.array(*columns).alias("cells"), *(c for c in rows.columns if c not in columns), *known)

    rows = reduce(DataFrame.unionByName, [scan(*form, paths) for form, paths in sorted(alike.items())])
    return rows if by_header else rows.join(files.select("path", "names"), "path")


def cell(*names: str) -> Column:
    """The text under the first of these column names that has any; empty text is null."""
    places = [(F.array_position("names", n) - 1).cast("int") for n in names]
    return F.coalesce(*[F.nullif(F.get("cells", at), F.lit("")) for at in places])


@dataclass(frozen=True)
class Declared:
    """A column that a feed should have: its type, and what it holds where a delivery lacks the column."""

    name: str
    type: str
    default: Callable[[], Column] | None = None

    def missing(self) -> Column:
        return (F.lit(None) if self.default is None else self.default()).cast(self.type)


def declare(text: str, **defaults: Callable[[], Column]) -> tuple[Declared, ...]:
    """Declarations from ``name type, ...``; a column without default is null where it is missing."""
    return tuple(Declared(*column.split(), defaults.get(column.split()[0])) for column in text.split(","))


def read_as_declared(rows: DataFrame, declared: Sequence[Declared], keep: Sequence[str] = ()) -> DataFrame:
    """The declared columns of parsed text records or of a landed table, and ``unreadable``.

    A cell that can't be read as its declared type becomes null, and ``unreadable`` lists its column. Empty
    cells are null and readable. Other columns go, but for those in ``keep``.
    """
    from_text = "cells" in rows.columns and "names" in rows.columns
    stored = {f.name: f.dataType for f in rows.schema.fields}
    types = rows.select(*[F.lit(None).cast(d.type).alias(d.name) for d in declared]).schema
    columns, unreadable = [], []
    for d in declared:
        if from_text:
            value, present = cell(d.name), F.array_contains("names", d.name)
        elif d.name not in stored:
            columns.append(d.missing().alias(d.name))
            continue
        elif stored[d.name] == types[d.name].dataType:
            columns.append(F.col(d.name))
            continue
        else:
            value, present = F.nullif(F.col(d.name).cast("string"), F.lit("")), F.lit(True)
        read = value.try_cast(d.type)
        columns.append(F.when(present, read).otherwise(d.missing()).alias(d.name))
        unreadable.append(F.when(value.isNotNull() & read.isNull(), F.lit(d.name)))
    lists = F.array_compact(F.array(*unreadable)) if unreadable else F.array().cast("array<string>")
    return rows.select(*keep, *columns, lists.alias("unreadable"))


def unreadable_cells(rows: DataFrame, file: str = "source_file") -> DataFrame:
    """How many cells of each file and column couldn't be read."""
    return rows.select(file, F.explode("unreadable").alias("coluna")).groupBy(file, "coluna").agg(F.count("*").alias("celulas"))
