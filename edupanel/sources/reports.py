"""Report files landed line by line: ``(line_id, source_file, line_no, raw bytes)``.

Treasury reports and grant listings are semicolon-separated text with a free-form preamble, a
header found by keywords, data lines and footers, in Latin-1 or UTF-8 (sometimes with a byte-order
mark). Parsing runs on the landed lines table:

* one pass describes every file in one row: encoding, byte-order mark, delimiter, header line and year;
* data lines are joined to that small table, which is broadcast after a check of its size;
* blank municipality cells are forward-filled within a file in bounded chunks.

No step needs a file's lines in one task, so a very large report does not become a straggler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.functions.text import first_year, strip_blanks
from edupanel.session import materialize


def bom() -> Column:
    """The UTF-8 byte-order mark as a binary literal."""
    return F.lit(bytearray(b"\xef\xbb\xbf"))

MANDATORY = "mandatory"
VOLUNTARY = "voluntary"
MIN_REPORT_YEAR = 2011
UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

#: The table of files is broadcast up to this size.
BROADCAST_BYTES = 32 << 20

MUNICIPALITY_MARKERS = ("MUNIC", "PREFEITURA")
HEADER_MARKERS = ("TRIBUTO", "TOTAL", "JANEIRO", "VALOR", "DATA")


def _contains_any(x: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | x.contains(w)
    return cond


def _without_bom() -> Column:
    marked = (F.col("line_no") == 1) & (F.substring("raw", 1, 3) == bom())
    return F.when(marked, F.expr("substring(raw, 4)")).otherwise(F.col("raw"))


def line_text(encoding: Column) -> Column:
    """Text of a line in its file's encoding, without the byte-order mark."""
    return F.when(encoding == UTF8, _without_bom().cast("string")).otherwise(F.decode("raw", LATIN1))


def _profile() -> list[Column]:
    """Aggregates of a file's lines: the encoding is judged on every line."""
    first = F.col("line_no") == 1
    valid = F.is_valid_utf8(_without_bom().cast("string"))
    pipe = first & (F.instr(F.col("raw").cast("string"), "|") > 0)
    return [F.max(first & (F.substring("raw", 1, 3) == bom())).alias("has_bom"),
            F.when(F.bool_and(valid), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
            F.count(F.lit(1)).alias("linhas"),
            F.when(F.max(pipe), F.lit("|")).otherwise(F.lit(";")).alias("delimiter")]


def profile_files(lines: DataFrame, feed: str) -> DataFrame:
    """One row per file: encoding, byte-order mark, delimiter, line count."""
    return lines.groupBy("source_file").agg(*_profile()).withColumn("feed", F.lit(feed))


def header_cells(text: Column) -> Column:
    """Cells of a line for header matching: upper-cased, trimmed, double quotes removed."""
    return F.transform(F.split(text, ";"), lambda c: F.regexp_replace(strip_blanks(F.upper(c)), '"', ""))


def is_report_header(text: Column) -> Column:
    cells = header_cells(text)
    return (F.exists(cells, lambda c: _contains_any(c, MUNICIPALITY_MARKERS))
            & F.exists(cells, lambda c: _contains_any(c, HEADER_MARKERS))
            & (F.size(F.filter(cells, lambda c: c != "")) > 2))


def _first_line(condition: Column, text: Column) -> Column:
    """Number and text of a file's first line that meets the condition, as an aggregate."""
    return F.min(F.when(condition, F.struct("line_no", "line_id", text.alias("text"))))


def mandatory_files(lines: DataFrame) -> DataFrame:
    """Per file: encoding, year from the name, header line and the reason why the file is skipped.

    The header is sought in both encodings at once, because the right one is known only after all lines.
    """
    sought = [_first_line(is_report_header(line_text(F.lit(e))), line_text(F.lit(e))).alias(e) for e in (UTF8, LATIN1)]
    header = F.when(F.col("encoding") == UTF8, F.col(f"`{UTF8}`")).otherwise(F.col(f"`{LATIN1}`"))
    files = (lines.groupBy("source_file").agg(*_profile(), *sought)
             .withColumn("_header", header).withColumn("ano", first_year("source_file", r"(20[12]\d)")))
    motivo = (F.when(F.col("ano").isNull(), F.lit("sem ano"))
              .when(F.col("ano") < MIN_REPORT_YEAR, F.lit("ano < 2011"))
              .when(F.col("_header").isNull(), F.lit("sem cabeçalho")))
    files = files.withColumn("motivo", motivo).withColumn("_header", F.when(F.col("motivo").isNull(), F.col("_header")))
    return files.select(F.lit(MANDATORY).alias("feed"), "source_file", "ano",
                        F.col("_header.line_no").cast("int").alias("header_line_no"), "motivo", "encoding",
                        F.col("_header.text").alias("header"))


def marker_files(lines: DataFrame, marker: str = "FAVORECIDO", probe_lines: int = 10) -> DataFrame:
    """Per Latin-1 file: the first of the first ``probe_lines`` lines containing ``marker``, else line 1."""
    text = line_text(F.lit(LATIN1))
    hit = (F.col("line_no") <= probe_lines) & F.upper(text).contains(marker)
    files = lines.groupBy("source_file").agg(_first_line(hit, text).alias("_hit"),
                                             _first_line(F.col("line_no") == 1, text).alias("_top"))
    return files.select(F.lit(VOLUNTARY).alias("feed"), "source_file", F.lit(None).cast("int").alias("ano"),
                        F.coalesce("_hit.line_no", F.lit(1)).cast("int").alias("header_line_no"),
                        F.lit(None).cast("string").alias("motivo"), F.lit(LATIN1).alias("encoding"),
                        F.coalesce("_hit.text", "_top.text").alias("header"))


def column_names(text: Column) -> Column:
    """Header names: upper-cased, trimmed; a repeated name gets the first free suffix of _1, _2, ..."""
    names = F.transform(F.split(text, ";"), lambda c: strip_blanks(F.upper(c)))

    def free(taken: Column, name: Column) -> Column:
        suffixed = F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda i: F.concat(name, F.lit("_"), i.cast("string")))
        return F.when(F.array_contains(taken, name), F.get(F.array_except(suffixed, taken), F.lit(0))).otherwise(name)

    return F.aggregate(names, F.array().cast("array<string>"), lambda taken, name: F.array_append(taken, free(taken, name)))


def first_index(names: Column, predicate) -> Column:
    """0-based index of the first name satisfying ``predicate``; -1 if none."""
    return F.array_position(F.transform(names, predicate), True).cast("int") - 1


def file_layouts(files: DataFrame) -> DataFrame:
    """One row per usable file: column names and the indexes of the roles it plays."""
    names = F.col("colunas")
    return files.filter(F.col("header").isNotNull()).withColumn("colunas", column_names(F.col("header"))).select(
        "source_file", "ano", "header_line_no", "encoding", "colunas",
        first_index(names, lambda x: _contains_any(x, MUNICIPALITY_MARKERS)).alias("idx_municipio"),
        first_index(names, lambda x: x.contains("TRIBUTO")).alias("idx_tributo"),
        first_index(names, lambda x: x.contains("TOTAL")).alias("idx_total"),
    )


def data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Lines after their file's header, with ``cells`` split on ';' and the file layout attached.

    Lines are not shuffled by file unless there are so many files that their layouts cannot be broadcast.
    """
    layouts = materialize(layouts)
    size = layouts.agg(F.sum(F.octet_length(F.array_join("colunas", ";")) + 20 * F.size("colunas") + 200)).first()[0]
    layouts = F.broadcast(layouts) if (size or 0) <= BROADCAST_BYTES else layouts
    return (lines.join(layouts, "source_file", "inner")
            .filter(F.col("line_no") > F.col("header_line_no"))
            .withColumn("cells", F.split(line_text(F.col("encoding")), ";")))


def cell_at(idx: Column) -> Column:
    """Cell at a 0-based index; null if the index is -1 or past the end of the line."""
    return F.when(idx >= 0, F.try_element_at(F.col("cells"), idx + 1))


def blank_to_null(c: Column) -> Column:
    return F.when(strip_blanks(c) != "", c)
