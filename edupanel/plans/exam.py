"""Exam microdata: curation, the analysis cohort and the descriptive reports built on it.

Curation (per delivered row): exact repeats count once; per year, ``.txt`` deliveries are used only
when the year has no ``.csv`` delivery; the year comes from ``nu_ano`` or else the file name; practice
takers are dropped by the flag the year carries; all four tests must be attended; the participant must
live, study or sit the exam in the study region (names matched after folding). The result carries the
objective mean and decoded labels, one row per (registration, year).

Plan shape: two tiny per-year aggregates (which years have ``.csv`` rows and which carry the
practice flag, bounded by the number of years) are broadcast into one scan-side filter; the region
test is a literal hash set; the only shuffle is the final de-duplication on the filtered rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.functions.text import first_year, fold
from edupanel.operators import aggregates as agg
from edupanel.session import materialize, scratch_path, shared, shared_step
from edupanel.sources import tables as T
from edupanel.sources.gazetteer import Region, load_region
from edupanel.sources.releases import read_release, release_table
from edupanel.sources.sinks import write_table
from edupanel.sources.text_files import declare, read_as_declared, unreadable_cells

YEARS = (2013, 2022)
SCORES = ("nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt")

#: The exam files' columns. The year is also in the name of a file.
EXAM_COLUMNS = declare(
    "nu_inscricao long, nu_ano int, in_treineiro int, tp_escola int, tp_st_conclusao int, tp_dependencia_adm_esc int, tp_cor_raca int, "
    "co_municipio_residencia long, co_municipio_esc long, co_municipio_prova long, "
    "no_municipio_residencia string, no_municipio_esc string, no_municipio_prova string, "
    "tp_presenca_cn int, tp_presenca_ch int, tp_presenca_lc int, tp_presenca_mt int, "
    "nu_nota_cn double, nu_nota_ch double, nu_nota_lc double, nu_nota_mt double, nu_nota_redacao double, "
    "q001 string, q002 string, q005 string, q006 string, q025 string",
    nu_ano=lambda: first_year("source_file"),
)

CURATED_COLUMNS = (
    "nu_inscricao", "ano", "no_municipio_residencia", "no_municipio_esc", "no_municipio_prova",
    "co_municipio_esc", "tp_dependencia_adm_esc", "tp_escola", "in_treineiro", "tp_st_conclusao",
    "nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao", "tp_cor_raca",
    "q001", "q002", "q006", "nota_media_obj", "renda_familiar", "escolaridade_pai",
    "escolaridade_mae", "raca_desc", "tipo_escola",
)

COHORT_COLUMNS = (
    "nu_inscricao", "ano", "municipio", "rede", "setor", "nu_nota_cn", "nu_nota_ch", "nu_nota_lc",
    "nu_nota_mt", "nu_nota_redacao", "nota_media_obj", "q006", "renda_familiar", "escolaridade_mae",
    "escolaridade_pai", "tp_cor_raca",
)


# ---------------------------------------------------------------- file selection and year

def file_extension(source_file: Column) -> Column:
    return F.lower(F.regexp_extract(source_file, r"\.([A-Za-z0-9]+)$", 1))


def is_candidate_file(source_file: Column) -> Column:
    """Exam data files: the base name holds MICRODADOS and not ITENS (any case)."""
    base = F.upper(F.substring_index(source_file, "/", -1))
    return base.contains("MICRODADOS") & ~base.contains("ITENS")


def folder_year(source_file: Column) -> Column:
    return first_year(source_file, r"(?i)microdados_exame_(\d{4})")


def exam_year(df: DataFrame) -> Column:
    return F.coalesce(F.col("nu_ano"), first_year(F.col("source_file")))


def candidate_rows(raw: DataFrame, years: tuple[int, int] | None = YEARS) -> DataFrame:
    """Rows of exam data files with ``ano`` and whether they come from a ``.csv`` file (``_csv``)."""
    rows = (raw.filter(is_candidate_file(F.col("source_file")))
            .withColumn("ano", exam_year(raw).cast("int"))
            .withColumn("_csv", file_extension(F.col("source_file")) == "csv"))
    return rows if years is None else rows.filter(F.col("ano").between(*years))


def flags_by_kind(rows: DataFrame) -> DataFrame:
    """For each year and kind of file, whether any row carries the practice flag."""
    return rows.groupBy("ano", "_csv").agg(F.max(F.col("in_treineiro").isNotNull()).alias("_flag"))


def with_year_rules(rows: DataFrame, per_kind: DataFrame) -> DataFrame:
    """Rows from ``.txt`` files only for years without ``.csv`` rows; ``_year_has_flag`` tells whether those that count carry the practice flag."""
    per_year = per_kind.groupBy("ano").agg(F.max("_csv").alias("_year_has_csv"), F.max_by("_flag", "_csv").alias("_year_has_flag"))
    # One row per year: a broadcast of a table bounded by the calendar.
    rows = rows.join(F.broadcast(per_year), "ano", "inner")
    return rows.filter(F.col("_csv") | ~F.col("_year_has_csv"))


def select_delivered_rows(raw: DataFrame, years: tuple[int, int] | None = YEARS) -> DataFrame:
    """The rows that count for their year, exact repeats included."""
    # The names of files are examined once for each file and year, not again for every row.
    files = raw.groupBy("source_file", "nu_ano").agg(F.max("in_treineiro").alias("in_treineiro"))
    return with_year_rules(candidate_rows(raw, years), flags_by_kind(candidate_rows(files, years)))


def no_practice_by_flag() -> Column:
    return F.coalesce(F.col("in_treineiro") == 0, F.lit(False))


def no_practice_by_stage() -> Column:
    return F.coalesce(F.col("tp_st_conclusao") != 3, F.lit(False))


def practice_rule() -> Column:
    """Not a practice taker: the flag is 0 where the year carries it, else not still in school."""
    return F.when(F.col("_year_has_flag"), no_practice_by_flag()).otherwise(no_practice_by_stage())


def all_present() -> Column:
    cond = F.lit(True)
    for t in ("cn", "ch", "lc", "mt"):
        cond = cond & (F.col(f"tp_presenca_{t}") == 1)
    return F.coalesce(cond, F.lit(False))


def objective_mean() -> Column:
    """Mean of the four objective tests; null if any is null (the essay is excluded)."""
    return (F.col("nu_nota_cn") + F.col("nu_nota_ch") + F.col("nu_nota_lc") + F.col("nu_nota_mt")) / 4.0


def decoded_labels() -> list[Column]:
    return [
        cb.decode_letter("q006", cb.INCOME).alias("renda_familiar"),
        cb.decode_letter("q001", cb.SCHOOLING).alias("escolaridade_pai"),
        cb.decode_letter("q002", cb.SCHOOLING).alias("escolaridade_mae"),
        cb.decode_number("tp_cor_raca", cb.RACE).alias("raca_desc"),
        cb.decode_number("tp_escola", cb.SCHOOL_TYPE).alias("tipo_escola"),
    ]


def in_region_any(region: Region) -> Column:
    return (region.contains(fold("no_municipio_residencia")) | region.contains(fold("no_municipio_prova"))
            | region.contains(fold("no_municipio_esc")))


def curate_exam_frame(raw: DataFrame, region: Region | None) -> DataFrame:
    """Curated exam microdata; ``region=None`` keeps every municipality (national curation)."""
    rows = select_delivered_rows(raw)
    keep = practice_rule() & all_present()
    if region is not None:
        keep = keep & in_region_any(region)
    return curated_columns(rows.filter(keep).dropDuplicates(["nu_inscricao", "ano"]))


def curated_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(*CURATED_COLUMNS[:19], objective_mean().alias("nota_media_obj"), *decoded_labels(), *more)


def network_label(code: Column) -> Column:
    return F.coalesce(F.try_element_at(cb.map_literal(cb.NETWORK), code), F.lit(cb.NETWORK_UNKNOWN))


def analysis_cohort_frame(curated: DataFrame, region: Region, extra: tuple[str, ...] = ()) -> DataFrame:
    """Region-school participants with display name, network and sector (plus ``extra`` curated columns)."""
    key = fold("no_municipio_esc")
    code = F.coalesce(F.col("tp_dependencia_adm_esc"),
                      F.when(F.col("tp_escola") == 3, F.lit(4)))
    rede = network_label(code)
    cohort = (curated.filter(region.contains(key))
              .filter(F.coalesce(F.col("in_treineiro") != 1, F.lit(True)))
              .filter(F.col("ano").between(*YEARS))
              .withColumn("municipio", region.display(key))
              .withColumn("rede", rede)
              .withColumn("setor", F.when(F.col("rede") == "Privada", "Privada").otherwise("Pública")))
    return cohort.select(*COHORT_COLUMNS, *extra)


# ---------------------------------------------------------------- loading helpers

def declared_exam_rows(landed: DataFrame) -> DataFrame:
    """Landed exam rows under the declared schema, with their other columns and ``unreadable``, the columns of bad cells."""
    declared = {d.name for d in EXAM_COLUMNS}
    return read_as_declared(landed, EXAM_COLUMNS, keep=[c for c in landed.columns if c not in declared])


def load_raw_exam(spark: SparkSession, root: str) -> DataFrame:
    return declared_exam_rows(T.read_table(spark, root, T.EXAM)).drop("unreadable")


def load_region_of(spark: SparkSession, root: str) -> Region:
    return load_region(T.read_table(spark, root, T.MUNICIPALITIES))


#: Curated columns that some reports need besides those of the cohort.
EXTRA_COLUMNS = ("q001", "q002")


@shared_step
def regional_exam(spark: SparkSession, root: str) -> DataFrame:
    """The region's curated exam rows."""
    return curate_exam_frame(load_raw_exam(spark, root), load_region_of(spark, root))


@shared
def written_cohort(spark: SparkSession, root: str) -> DataFrame:
    return materialize(analysis_cohort_frame(regional_exam(spark, root), load_region_of(spark, root), EXTRA_COLUMNS))


def cohort(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return written_cohort(spark, root).select(*COHORT_COLUMNS, *extra)


def scored(spark: SparkSession, root: str) -> DataFrame:
    return cohort(spark, root).filter(F.col("nota_media_obj").isNotNull())


# ---------------------------------------------------------------- jobs

def release_exam_table(curated: DataFrame, table_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Make ``curated`` the new table by year, or replace only these ``years``, and then the consolidated one, which is returned.

    A stop on the way leaves each table as it was or as it should be; running the job again completes both.
    """
    spark, by_year, whole = curated.sparkSession, os.path.join(table_dir, "by_year"), os.path.join(table_dir, "all")
    release_table(curated, by_year, "ano", years)
    release_table(read_release(spark, by_year, curated.schema, "ano").select(*CURATED_COLUMNS), whole)
    return read_release(spark, whole, curated.schema)


def curate_exam(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Release the regional curated exam table, by year and consolidated, with audits of files and of unreadable cells.

    Returns the consolidated table as read back, so later steps start from storage, not lineage.
    """
    out_dir = out_dir or scratch_path(spark, "exam_curated")
    rows = declared_exam_rows(T.read_table(spark, root, T.EXAM))
    table = release_exam_table(curate_exam_frame(rows, load_region_of(spark, root)), out_dir)
    from edupanel.plans.audit import exam_file_audit
    write_table(exam_file_audit(spark, root), os.path.join(out_dir, "audit"))
    write_table(unreadable_cells(rows), os.path.join(out_dir, "unreadable"))
    return table


def analysis_cohort(spark: SparkSession, root: str) -> DataFrame:
    return cohort(spark, root)


def decode_exam_codes(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw_exam(spark, root).dropDuplicates(["nu_inscricao", "source_file"])
    return raw.select("nu_inscricao", "source_file", *decoded_labels())


def score_statistics_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    c = cohort(spark, root)
    vals = c.filter(F.col("nota_media_obj").isNotNull())
    med = agg.exact_quantiles(vals, ["municipio"], "nota_media_obj", {"mediana": 0.5})
    moments = c.groupBy("municipio").agg(
        F.count("nota_media_obj").alias("participantes"),
        F.avg("nota_media_obj").alias("media"),
        F.stddev_samp("nota_media_obj").alias("desvio_padrao"),
        F.avg("nu_nota_redacao").alias("media_redacao"),
    )
    return (moments.join(med.select("municipio", "mediana"), "municipio", "left")
            .select("municipio", "participantes", "media", "mediana", "desvio_padrao", "media_redacao")
            .orderBy(F.col("media").desc_nulls_last(), "municipio"))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    from edupanel.plans.admissions import admission_panel
    c = cohort(spark, root)
    approvals = (admission_panel(spark, root).filter(F.col("ano").between(2014, 2023))
                 .select(F.sum("total_aprovados").cast("long")).scalar())
    return c.agg(F.count(F.lit(1)).alias("participantes"),
                 F.avg("nota_media_obj").alias("media_geral")).select(
        "participantes", F.coalesce(approvals, F.lit(0).cast("long")).alias("total_aprovados"), "media_geral")


def municipality_score_extremes(spark: SparkSession, root: str) -> DataFrame:
    return agg.group_extremes(scored(spark, root), "municipio", "nota_media_obj")


def yearly_score_ci(spark: SparkSession, root: str, z: float = 1.96) -> DataFrame:
    out = agg.mean_ci(cohort(spark, root), ["ano"], "nota_media_obj", z)
    return out.select("ano", "n", "media", "erro_padrao", "lim_inf", "lim_sup")


def score_central_tendency(spark: SparkSession, root: str) -> DataFrame:
    vals = scored(spark, root)
    med = agg.exact_quantiles(vals, [], "nota_media_obj", {"mediana": 0.5})
    rounded = vals.groupBy(F.rint("nota_media_obj").alias("_r")).agg(F.count(F.lit(1)).alias("_c"))
    mode = rounded.select(F.max_by("_r", F.struct(F.col("_c"), -F.col("_r"))).alias("moda")).scalar()
    mean = vals.select(F.avg("nota_media_obj")).scalar()
    return med.select(mean.alias("media"), "mediana", mode.alias("moda"))


def slice_by(rows: DataFrame, networks: Iterable[str] | None = None, year: int | None = None) -> DataFrame:
    """Rows of the chosen networks and year. None keeps all; an empty choice of networks keeps no rows."""
    if networks is not None:
        rows = rows.filter(F.col("rede").isin(*networks))
    return rows if year is None else rows.filter(F.col("ano") == year)


def score_summary_frame(scores: DataFrame) -> DataFrame:
    """Mean, median and mode for each network and year, for all networks ("Todas") and all years ("Todos")."""
    keys = ["rede", "ano"]
    chosen = (scores.select(F.explode(F.array("rede", F.lit("Todas"))).alias("rede"), "ano", "nota_media_obj")
              .select("rede", F.explode(F.array(F.col("ano").cast("string"), F.lit("Todos"))).alias("ano"), "nota_media_obj"))
    counts = materialize(agg.value_counts(chosen, keys, "nota_media_obj"))
    medians = agg.exact_quantiles(chosen, keys, "nota_media_obj", {"mediana": 0.5}, counts)
    means = counts.groupBy(*keys).agg((F.sum(F.col("nota_media_obj") * F.col("_cnt")) / F.sum("_cnt")).alias("media"))
    modes = (counts.groupBy(*keys, F.rint("nota_media_obj").alias("_r")).agg(F.sum("_cnt").alias("_c"))
             .groupBy(*keys).agg(F.max_by("_r", F.struct(F.col("_c"), -F.col("_r"))).alias("moda")))
    return medians.join(means, keys).join(modes, keys).select(*keys, "n", "media", "mediana", "moda")


def score_summary_by_filter(spark: SparkSession, root: str, networks: Iterable[str] | None = cb.NETWORKS,
                            year: int | None = None) -> DataFrame:
    """Central tendency of the objective score for every choice of network and year."""
    return score_summary_frame(slice_by(scored(spark, root), networks, year))


def score_box_stats(spark: SparkSession, root: str) -> DataFrame:
    out = agg.box_stats(scored(spark, root), ["ano", "rede"], "nota_media_obj")
    return out.select("ano", "rede", "n", "q1", "mediana", "q3", "bigode_inf", "bigode_sup", "outliers")


def score_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    return agg.histogram(scored(spark, root), ["rede"], "nota_media_obj", bins)


def score_density_curves(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return agg.density_curves(scored(spark, root), "rede", "nota_media_obj", points)


def score_by_income_bin(spark: SparkSession, root: str) -> DataFrame:
    c = cohort(spark, root).withColumn("_ord", cb.ordinal("q006", "ABCDEFGHIJKLMNOPQ"))
    ordem = None
    for i, (lo, hi, _label) in enumerate(cb.INCOME_BINS, start=1):
        cond = (F.col("_ord") > lo) & (F.col("_ord") <= hi)
        ordem = F.when(cond, F.lit(i)) if ordem is None else ordem.when(cond, F.lit(i))
    means = (c.filter(F.col("_ord").isNotNull()).withColumn("ordem", ordem).filter(F.col("ordem").isNotNull())
             .groupBy("ordem").agg(F.count(F.lit(1)).alias("n"),
                                   *[F.avg(s).alias(s.replace("nu_nota_", "media_"))
                                     for s in (*SCORES, "nu_nota_redacao")]))
    bins = spark.createDataFrame([(i, label) for i, (_lo, _hi, label) in enumerate(cb.INCOME_BINS, start=1)],
                                 "ordem int, faixa string")
    return (bins.join(means, "ordem", "left")
            .select("ordem", "faixa", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "media_cn", "media_ch", "media_lc", "media_mt", "media_redacao")
            .orderBy("ordem"))


def national_score_panel(spark: SparkSession, root: str) -> DataFrame:
    national = curate_exam_frame(load_raw_exam(spark, root), None)
    return (national.filter(F.col("co_municipio_esc").isNotNull())
            .groupBy("co_municipio_esc", "ano")
            .agg(F.count(F.lit(1)).alias("participantes"),
                 F.avg("nota_media_obj").alias("media_objetiva"),
                 F.avg("nu_nota_redacao").alias("media_redacao")))


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Deciles and quartiles per school municipality with rank error at most n / ``accuracy``."""
    national = curate_exam_frame(load_raw_exam(spark, root), None)
    vals = national.filter(F.col("co_municipio_esc").isNotNull() & F.col("nota_media_obj").isNotNull())
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = vals.groupBy("co_municipio_esc").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nota_media_obj", probs, accuracy).alias("_q"))
    return q.select("co_municipio_esc", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


def income_profile_by_network(spark: SparkSession, root: str) -> DataFrame:
    c = cohort(spark, root).filter(F.col("rede").isin(*cb.NETWORKS) & F.col("renda_familiar").isNotNull())
    totals = c.groupBy("rede").agg(F.count(F.lit(1)).alias("_total"))
    counts = c.groupBy("rede", "renda_familiar").agg(F.count(F.lit(1)).alias("n"))
    labels = F.array(*[F.lit(x) for x in cb.INCOME.values()])
    grid = totals.select("rede", "_total", F.explode(labels).alias("renda_familiar"))
    out = grid.join(counts, ["rede", "renda_familiar"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("rede", "renda_familiar", "n",
                      agg.round_half_even(100.0 * F.col("n") / F.col("_total"), 1).alias("pct"))


def income_band_shares(spark: SparkSession, root: str) -> DataFrame:
    c = cohort(spark, root).filter(F.col("rede").isin(*cb.NETWORKS))
    counts = c.groupBy("rede", cb.income_band("renda_familiar").alias("faixa")).agg(F.count(F.lit(1)).alias("n"))
    return agg.share_within(counts, ["rede"]).filter(F.col("faixa") != cb.OTHER_BAND) \
        .select("rede", "faixa", F.col("n").cast("long").alias("n"), "pct")


def access_band_shares(spark: SparkSession, root: str) -> DataFrame:
    vals = scored(spark, root)
    counts = vals.groupBy("setor", cb.access_band("nota_media_obj").alias("faixa")).agg(F.count(F.lit(1)).alias("n"))
    sectors = vals.groupBy("setor").agg(F.count(F.lit(1)).alias("_total"))
    bands = F.array(*[F.lit(label) for _lo, _hi, label in cb.ACCESS_BANDS])
    grid = sectors.select("setor", "_total", F.explode(bands).alias("faixa"))
    out = grid.join(counts, ["setor", "faixa"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("setor", "faixa", "n", agg.round_half_even(100.0 * F.col("n") / F.col("_total"), 1).alias("pct"))


def refresh_years(raw: DataFrame, region: Region, table_dir: str, years: tuple[int, ...]) -> DataFrame:
    """Recompute ``years`` with the curation rules and replace only those in the released table; returns the whole table.

    A chosen year that yields no rows is gone from the table.
    """
    return release_exam_table(curate_exam_frame(raw.filter(exam_year(raw).isin(*years)), region), table_dir, years)


def refresh_exam_years(spark: SparkSession, root: str, years: tuple[int, ...] = tuple(range(2017, 2023)),
                       out_dir: str | None = None) -> DataFrame:
    """Build the curated table, refresh the chosen years in place and report rows per year."""
    out_dir = out_dir or scratch_path(spark, "exam_refresh")
    raw, region = load_raw_exam(spark, root), load_region_of(spark, root)
    release_exam_table(curate_exam_frame(raw, region), out_dir)
    table = refresh_years(raw, region, out_dir, years)
    return (table.groupBy("ano").agg(F.count(F.lit(1)).alias("participantes"))
            .select(F.col("ano").cast("int"), "participantes", F.col("ano").isin(*years).alias("refreshed")))
