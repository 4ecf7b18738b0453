"""Treasury transfers: mandatory-transfer reports, voluntary grants, price index and the real-terms panel.

* Mandatory reports: header found by keywords, columns named by the header, municipality cells
  forward-filled within a file, amount = the first TOTAL column or else the sum of every column
  other than the municipality and revenue line, fund amount = amount on revenue lines naming FUNDEB.
* Voluntary grants: header = first line naming FAVORECIDO among the first ten, year from the first
  cell, municipality = first region name (in list order) contained in the beneficiary text.
* Price index: monthly percentages chained into levels; yearly factor = December 2024 level / mean
  level of the year.
* Panel: full outer join of the two ledgers per (municipality key, year), deflated by the factor of
  the year (1.0 where there is none, so later years stay nominal).

Money is summed as decimals so totals do not depend on partitioning, and cast to double at the end.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.money import MONEY, clean_currency, dot_decimal_cell, zero_cell
from edupanel.functions.text import fold, report_name_key, strip_blanks
from edupanel.operators.windows import forward_fill, running_product
from edupanel.session import materialize, scratch_path, shared
from edupanel.sources import reports as R
from edupanel.sources import tables as T
from edupanel.sources.gazetteer import Region, first_named, folded_gazetteer, load_region
from edupanel.sources.sinks import write_table

BASE_YEAR, BASE_MONTH = 2024, 12
WIDE_YEARS = tuple(range(2011, 2026))
MONTHS = ("JANEIRO", "FEVEREIRO", "MARCO", "ABRIL", "MAIO", "JUNHO", "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO",
          "DEZEMBRO")


# ---------------------------------------------------------------- mandatory reports

def mandatory_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per report file, from one pass over all lines."""
    return materialize(R.mandatory_files(T.read_table(spark, root, T.TRANSFERS)))


def mandatory_data(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Data lines of the usable report files."""
    files = mandatory_files(spark, root) if files is None else files
    return R.data_lines(T.read_table(spark, root, T.TRANSFERS), R.file_layouts(files))


def line_amounts(data: DataFrame) -> DataFrame:
    """Amount and fund amount of each data line, under its file's layout."""
    def skip(i):
        return (i == F.col("idx_municipio")) | (i == F.col("idx_tributo"))

    parts = F.aggregate(
        F.sequence(F.lit(0), F.size("colunas") - 1), F.lit(0).cast(MONEY),
        lambda acc, i: (acc + F.when(skip(i), F.lit(0).cast(MONEY))
                        .otherwise(clean_currency(F.try_element_at(F.col("cells"), i + 1)))).cast(MONEY))
    amount = F.when(F.col("idx_total") >= 0, clean_currency(R.cell_at(F.col("idx_total")))).otherwise(parts)
    fund_line = F.coalesce(F.upper(R.cell_at(F.col("idx_tributo"))).contains("FUNDEB"), F.lit(False))
    return (data.withColumn("_amount", amount)
            .withColumn("_fund", F.when(fund_line, F.col("_amount")).otherwise(F.lit(0).cast(MONEY))))


def municipality_filled(data: DataFrame) -> DataFrame:
    """Blank municipality cells take the last non-blank cell above them in the same file."""
    cell = R.blank_to_null(R.cell_at(F.col("idx_municipio")))
    return forward_fill(data.withColumn("_muni_cell", cell), "_muni_cell", ["source_file"],
                        ["line_no", "line_id"], "line_no", "_muni")


def mandatory_totals_frame(data: DataFrame, region: Region | None) -> DataFrame:
    """Totals by name key and year; without a region for every name that the reports use."""
    filled = municipality_filled(data).withColumn("municipio", report_name_key(F.col("_muni")))
    kept = line_amounts(filled.filter(F.col("municipio").isNotNull() if region is None else region.contains(F.col("municipio"))))
    return kept.groupBy("municipio", "ano").agg(F.sum("_amount").alias("total_obrig"),
                                                F.sum("_fund").alias("total_fundeb"))


def _load_region(spark: SparkSession, root: str) -> Region:
    return load_region(T.read_table(spark, root, T.MUNICIPALITIES))


def mandatory_transfer_totals(spark: SparkSession, root: str) -> DataFrame:
    out = mandatory_totals_frame(mandatory_data(spark, root), _load_region(spark, root))
    return out.select("municipio", "ano", F.col("total_obrig").cast("double"), F.col("total_fundeb").cast("double"))


# ---------------------------------------------------------------- voluntary grants

def voluntary_data(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the grant listings."""
    lines = T.read_table(spark, root, T.GRANTS)
    layouts = R.file_layouts(R.marker_files(lines)).withColumns({
        "idx_favorecido": R.first_index(F.col("colunas"), lambda x: x == "FAVORECIDO"),
        "idx_total_exato": R.first_index(F.col("colunas"), lambda x: x == "TOTAL"),
    })
    return R.data_lines(lines, layouts)


def beneficiaries(data: DataFrame, region: Region) -> DataFrame:
    fav = R.cell_at(F.col("idx_favorecido"))
    return data.withColumn("favorecido", fav).withColumn("municipio", region.first_contained(fold(fav)))


def beneficiaries_nationwide(data: DataFrame, names: DataFrame) -> DataFrame:
    """Beneficiaries with the municipality they name in whole words: the first in the text, then the longest."""
    fav = R.cell_at(F.col("idx_favorecido"))
    return first_named(data, fold(fav), names.select("chave"), lambda: [F.col("inicio"), -F.length("chave")], whole_words=True)


def voluntary_totals_frame(rows: DataFrame) -> DataFrame:
    """Totals of grant lines by the municipality that `beneficiaries` found."""
    year = strip_blanks(F.try_element_at(F.col("cells"), F.lit(1))).try_cast("int")
    amount = F.when(F.col("idx_total_exato") >= 0, clean_currency(R.cell_at(F.col("idx_total_exato")))) \
        .otherwise(F.lit(0).cast(MONEY))
    kept = rows.withColumn("ano", year).filter(F.col("municipio").isNotNull() & F.col("ano").isNotNull())
    return kept.groupBy("municipio", "ano").agg(F.sum(amount).alias("total_voluntario"))


def voluntary_transfer_totals(spark: SparkSession, root: str) -> DataFrame:
    out = voluntary_totals_frame(beneficiaries(voluntary_data(spark, root), _load_region(spark, root)))
    return out.select("municipio", "ano", F.col("total_voluntario").cast("double"))


def extract_beneficiary_municipality(spark: SparkSession, root: str) -> DataFrame:
    rows = beneficiaries(voluntary_data(spark, root), _load_region(spark, root))
    return rows.select("line_id", "favorecido", "municipio")


# ---------------------------------------------------------------- price index

def price_levels_frame(inflation: DataFrame) -> DataFrame:
    """Monthly levels: running product of (1 + pct/100) in date order.

    The window is global on purpose: the series has one row per month (bounded by the calendar).
    """
    months = (inflation.select(F.try_to_date(F.col("data"), "dd/MM/yyyy").alias("mes_ref"),
                               strip_blanks(F.col("valor")).try_cast("double").alias("pct"))
              .filter(F.col("mes_ref").isNotNull() & F.col("pct").isNotNull())
              .withColumn("ano", F.year("mes_ref")).withColumn("mes", F.month("mes_ref")))
    return running_product(months, 1 + F.col("pct") / 100.0, "mes_ref", "nivel") \
        .select("mes_ref", "ano", "mes", "pct", "nivel")


def deflator_frame(inflation: DataFrame) -> DataFrame:
    """Yearly factor = base-month level / mean monthly level of the year (months up to the base)."""
    levels = price_levels_frame(inflation.filter(
        F.try_to_date(F.col("data"), "dd/MM/yyyy") <= F.make_date(F.lit(BASE_YEAR), F.lit(BASE_MONTH), F.lit(1))))
    base = levels.filter((F.col("ano") == BASE_YEAR) & (F.col("mes") == BASE_MONTH)).select(F.max("nivel")).scalar()
    return levels.groupBy("ano").agg((base / F.avg("nivel")).alias("fator"))


def price_index_levels(spark: SparkSession, root: str) -> DataFrame:
    return price_levels_frame(T.read_table(spark, root, T.INFLATION))


def deflator_factors(spark: SparkSession, root: str) -> DataFrame:
    return deflator_frame(T.read_table(spark, root, T.INFLATION))


# ---------------------------------------------------------------- the panel

def merge_ledgers(mandatory: DataFrame, voluntary: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    merged = mandatory.join(voluntary, ["municipio", "ano"], "full")
    return merged.select(
        "municipio", "ano",
        F.coalesce("total_obrig", zero).alias("total_obrig"),
        F.coalesce("total_fundeb", zero).alias("total_fundeb"),
        F.coalesce("total_voluntario", zero).alias("total_voluntario"),
    ).withColumn("total_geral", F.col("total_obrig") + F.col("total_voluntario"))


def deflate(panel: DataFrame, factors: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    """Multiply amounts by the year's factor (1.0 where the year has none).

    The factor table has one row per year, so it is broadcast.
    """
    joined = panel.join(F.broadcast(factors), "ano", "left")
    f = F.coalesce(F.col("fator"), F.lit(1.0))
    return joined.withColumns({a: F.col(a).cast("double") * f for a in amounts}).drop("fator")


@shared
def transfers_panel(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    region = _load_region(spark, root)
    mandatory = mandatory_totals_frame(mandatory_data(spark, root, files), region)
    voluntary = voluntary_totals_frame(beneficiaries(voluntary_data(spark, root), region))
    factors = deflator_frame(T.read_table(spark, root, T.INFLATION))
    panel = deflate(merge_ledgers(mandatory, voluntary), factors,
                    ("total_obrig", "total_fundeb", "total_voluntario", "total_geral"))
    return materialize(panel.select("municipio", F.col("ano").cast("int"), "total_obrig", "total_fundeb",
                                    "total_voluntario", "total_geral"))


def curate_transfers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the real-terms panel and the report of skipped report files; return the panel."""
    out_dir = out_dir or scratch_path(spark, "transfers_curated")
    files = mandatory_files(spark, root)
    write_table(transfers_panel(spark, root, files), os.path.join(out_dir, "panel"))
    skipped = files.filter(F.col("motivo").isNotNull()).drop("encoding", "header")
    write_table(skipped, os.path.join(out_dir, "skipped_files"))
    return spark.read.parquet(os.path.join(out_dir, "panel"))


AMOUNTS = ("total_obrig", "total_fundeb", "total_voluntario", "total_geral")


def national_panel_frame(mandatory: DataFrame, voluntary: DataFrame, names: DataFrame, factors: DataFrame) -> DataFrame:
    """Real-terms totals of all municipalities in ``names`` from totals by name key and year."""
    # Both sides are totals by now: a row for each name and year.
    known = merge_ledgers(mandatory, voluntary).join(names, F.col("municipio") == F.col("chave"))
    return deflate(known, factors, AMOUNTS).select("muni_code", "nome", F.col("ano").cast("int"), *AMOUNTS)


def national_transfers_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the municipality-by-year transfers panel of the whole country and return it."""
    out_dir = out_dir or scratch_path(spark, "national_transfers")
    # Of municipalities with the same folded name, the lowest code stands for all.
    names = folded_gazetteer(T.read_table(spark, root, T.MUNICIPALITIES)).groupBy("chave").agg(
        F.min("muni_code").alias("muni_code"), F.min_by("name", "muni_code").alias("nome")).filter(F.col("chave") != "")
    mandatory = mandatory_totals_frame(mandatory_data(spark, root), None)
    voluntary = voluntary_totals_frame(beneficiaries_nationwide(voluntary_data(spark, root), names))
    write_table(national_panel_frame(mandatory, voluntary, names, deflator_frame(T.read_table(spark, root, T.INFLATION))), out_dir)
    return spark.read.parquet(out_dir)


def monthly_layouts(layouts: DataFrame) -> DataFrame:
    """File layouts with the places of the twelve months, or of the date and value columns."""
    def place(name: str) -> Column:
        return R.first_index(F.col("colunas"), lambda x: fold(x) == name)

    return layouts.withColumns({"idx_meses": F.array(*[place(m) for m in MONTHS]), "idx_data": place("DATA"), "idx_valor": place("VALOR")})


def monthly_amounts_frame(data: DataFrame, region: Region) -> DataFrame:
    """Nominal amounts per region municipality and month, from month columns or from dated lines."""
    rows = municipality_filled(data).withColumn("municipio", report_name_key(F.col("_muni"))).filter(region.contains(F.col("municipio")))
    by_column = F.transform("idx_meses", lambda idx, i: F.struct((i + 1).alias("mes"), clean_currency(R.cell_at(idx)).alias("_amount")))
    month = F.regexp_extract(strip_blanks(R.cell_at(F.col("idx_data"))), r"^(0[1-9]|1[0-2])/\d{4}$", 1)
    dated = F.when(month != "", F.array(F.struct(month.try_cast("int").alias("mes"), clean_currency(R.cell_at(F.col("idx_valor"))).alias("_amount"))))
    given = F.when(F.exists("idx_meses", lambda idx: idx >= 0), by_column).otherwise(dated)
    return rows.select("municipio", "ano", F.inline(given)).groupBy("municipio", "ano", "mes").agg(F.sum("_amount").alias("valor_nominal"))


def deflate_months(amounts: DataFrame, levels: DataFrame) -> DataFrame:
    """Amounts at the prices of the base month; months after it, or without a level, stay nominal."""
    base = levels.filter((F.col("ano") == BASE_YEAR) & (F.col("mes") == BASE_MONTH)).select(F.max("nivel")).scalar()
    past = F.col("ano") * 12 + F.col("mes") <= BASE_YEAR * 12 + BASE_MONTH
    factors = levels.filter(past).groupBy("ano", "mes").agg((base / F.max("nivel")).alias("_factor"))
    nominal = F.col("valor_nominal").cast("double")
    # One factor for each month of the calendar: broadcast.
    return amounts.join(F.broadcast(factors), ["ano", "mes"], "left").select(
        "municipio", "ano", "mes", nominal.alias("valor_nominal"), (nominal * F.coalesce("_factor", F.lit(1.0))).alias("valor_real"))


def monthly_transfer_series(spark: SparkSession, root: str) -> DataFrame:
    """Mandatory transfers month by month, each deflated by its own price level."""
    layouts = monthly_layouts(R.file_layouts(mandatory_files(spark, root)))
    amounts = monthly_amounts_frame(R.data_lines(T.read_table(spark, root, T.TRANSFERS), layouts), _load_region(spark, root))
    return deflate_months(amounts, price_levels_frame(T.read_table(spark, root, T.INFLATION)))


def transfers_by_year_wide(spark: SparkSession, root: str) -> DataFrame:
    panel = transfers_panel(spark, root)
    wide = panel.groupBy("municipio").pivot("ano", list(WIDE_YEARS)).agg(F.first("total_geral"))
    return wide.select("municipio", *[F.col(str(y)).alias(f"a{y}") for y in WIDE_YEARS])


def top_transfer_municipalities(spark: SparkSession, root: str, n: int = 5, last_year: int = 2024) -> DataFrame:
    panel = transfers_panel(spark, root)
    ranked = (panel.groupBy("municipio").agg(F.sum("total_geral").alias("_all"))
              .orderBy(F.col("_all").desc(), "municipio").limit(n))
    from pyspark.sql import Window
    top = ranked.select("municipio", F.row_number().over(Window.orderBy(F.col("_all").desc(), "municipio"))
                        .cast("int").alias("posicao"))
    # At most n rows: broadcast.
    return (panel.filter(F.col("ano") <= last_year).join(F.broadcast(top), "municipio", "inner")
            .select("municipio", "ano", "total_geral", (F.col("total_geral") / 1e6).alias("total_milhoes"), "posicao"))


# ---------------------------------------------------------------- report-file profiles and audits

def profile_encodings(spark: SparkSession, root: str) -> DataFrame:
    parts = [R.profile_files(T.read_table(spark, root, name), feed)
             for name, feed in ((T.TRANSFERS, R.MANDATORY), (T.GRANTS, R.VOLUNTARY))]
    out = parts[0].unionByName(parts[1])
    return out.select("feed", "source_file", "encoding", "has_bom", "linhas")


def profile_delimiters(spark: SparkSession, root: str) -> DataFrame:
    parts = [R.profile_files(T.read_table(spark, root, name), feed)
             for name, feed in ((T.TRANSFERS, R.MANDATORY), (T.GRANTS, R.VOLUNTARY))]
    return parts[0].unionByName(parts[1]).select("feed", "source_file", "delimiter")


def locate_report_headers(spark: SparkSession, root: str) -> DataFrame:
    found = R.mandatory_files(T.read_table(spark, root, T.TRANSFERS)).unionByName(
        R.marker_files(T.read_table(spark, root, T.GRANTS)))
    return found.drop("encoding", "header")


def standardize_report_names(spark: SparkSession, root: str) -> DataFrame:
    data = mandatory_data(spark, root)
    first = F.try_element_at(F.col("cells"), F.lit(1))
    raw = data.select(first.alias("raw")).filter(F.col("raw").isNotNull() & (strip_blanks(F.col("raw")) != ""))
    return raw.distinct().select("raw", report_name_key(F.col("raw")).alias("chave"))


def amount_cells(data: DataFrame) -> DataFrame:
    """One row per data cell outside the municipality and revenue-line columns."""
    idx = F.posexplode(F.slice(F.col("cells"), 1, F.size("colunas")))
    cells = data.select("line_id", "source_file", "colunas", "idx_municipio", "idx_tributo",
                        idx.alias("_i", "texto"))
    cells = cells.filter((F.col("_i") != F.col("idx_municipio")) & (F.col("_i") != F.col("idx_tributo")))
    return cells.select("line_id", "source_file", F.element_at("colunas", F.col("_i") + 1).alias("coluna"), "texto")


def clean_currency_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = amount_cells(mandatory_data(spark, root))
    return cells.select("line_id", "coluna", "texto", clean_currency(F.col("texto")).cast("double").alias("valor"))


def currency_anomaly_audit(spark: SparkSession, root: str) -> DataFrame:
    cells = amount_cells(mandatory_data(spark, root))
    return cells.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("celulas"),
        F.count_if(zero_cell(F.col("texto"))).alias("zeradas"),
        F.count_if(dot_decimal_cell(F.col("texto"))).alias("ponto_decimal"))

