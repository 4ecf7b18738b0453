"""University application files: curation, the application funnel, quotas and course reports.

Column names drifted across deliveries (files up to 2017 use ``municipio_candidato``, ``aprovado``,
``matricula``, ``nome_ies``, ``nome_curso``; later ones ``no_municipio_candidato``, ``st_aprovado``,
``st_matricula``, ``no_ies``, ``no_curso``); each pair is merged into one canonical column. The year is
the first 20xx year in the file name; files without one are reported and skipped. Exact repeats
(equal application number) count once. Counts are of applications, not of people.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.functions.text import APPROVED_TEXTS, ENROLLED_TEXTS, first_year, fold, truthy_flag, upper_trim
from edupanel.operators.aggregates import round_half_even
from edupanel.session import materialize, scratch_path, shared, shared_step
from edupanel.sources import tables as T
from edupanel.sources.gazetteer import Region, load_region
from edupanel.sources.releases import read_release, release_table
from edupanel.sources.sinks import write_by_period, write_table

STUDY_YEARS = (2014, 2023)

# Canonical column -> historical spellings, canonical first.
ALIASES = {
    "municipio": ("municipio_candidato", "no_municipio_candidato"),
    "aprovado_txt": ("aprovado", "st_aprovado"),
    "matricula_txt": ("matricula", "st_matricula"),
    "ies": ("nome_ies", "no_ies"),
    "curso": ("nome_curso", "no_curso"),
}


def resolve_aliases(df: DataFrame, aliases: dict[str, tuple[str, ...]] = ALIASES) -> DataFrame:
    """Merge drifting columns: the first non-null among each canonical name's spellings."""
    present = set(df.columns)
    cols = {}
    for target, names in aliases.items():
        found = [F.col(n) for n in names if n in present]
        cols[target] = F.coalesce(*found) if found else F.lit(None).cast("string")
    return df.withColumns(cols)


def application_rows(raw: DataFrame) -> DataFrame:
    """Applications as delivered, repeats included, with ``ano`` from the file name (null when the name has none)."""
    return resolve_aliases(raw).withColumn("ano", first_year("source_file"))


def regional_applications(raw: DataFrame, region: Region) -> DataFrame:
    """Application microdata of region applicants in files with a year, with 0/1 flags."""
    key = fold("municipio")
    return (application_rows(raw)
            # Repeats are removed among the region's rows only, so the rest of the country isn't shuffled.
            .filter(F.col("ano").isNotNull() & region.contains(key))
            .dropDuplicates(["application_id"])
            .select("application_id", "source_file", "ano",
                    region.display(key).alias("municipio_candidato"),
                    F.col("aprovado_txt").alias("aprovado"), F.col("matricula_txt").alias("matricula"),
                    F.col("ies").alias("nome_ies"), F.col("curso").alias("nome_curso"),
                    "tp_cota", "ds_mod_concorrencia",
                    truthy_flag("aprovado_txt", APPROVED_TEXTS).alias("is_aprovado"),
                    truthy_flag("matricula_txt", ENROLLED_TEXTS).alias("is_matriculado")))


def funnel_panel(micro: DataFrame, *more: str) -> DataFrame:
    """Applications, approvals, enrolments and approval rate per municipality and year, and by ``more`` columns."""
    return (micro.groupBy("municipio_candidato", "ano", *more)
            .agg(F.count(F.lit(1)).alias("total_candidatos"),
                 F.sum("is_aprovado").cast("long").alias("total_aprovados"),
                 F.sum("is_matriculado").cast("long").alias("total_matriculados"))
            .withColumn("taxa_aprovacao", F.try_divide(F.col("total_aprovados"), F.col("total_candidatos"))))


def load(spark: SparkSession, root: str) -> tuple[DataFrame, Region]:
    raw = T.read_table(spark, root, T.ADMISSIONS)
    return raw, load_region(T.read_table(spark, root, T.MUNICIPALITIES))


@shared_step
def region_microdata(spark: SparkSession, root: str) -> DataFrame:
    """The region's applications."""
    return regional_applications(*load(spark, root))


@shared
def admission_panel(spark: SparkSession, root: str) -> DataFrame:
    return materialize(funnel_panel(region_microdata(spark, root)))


def files_without_year(raw: DataFrame) -> DataFrame:
    return (raw.filter(first_year("source_file").isNull()).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("linhas")).withColumn("motivo", F.lit("sem ano")))


def curate_admissions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write application microdata by year, the funnel panel and the skipped-file report."""
    out_dir = out_dir or scratch_path(spark, "admissions_curated")
    raw, region = load(spark, root)
    write_by_period(regional_applications(raw, region), os.path.join(out_dir, "microdata"), "ano")
    micro = spark.read.parquet(os.path.join(out_dir, "microdata"))
    write_table(funnel_panel(micro), os.path.join(out_dir, "panel"))
    write_table(files_without_year(raw), os.path.join(out_dir, "skipped_files"))
    return spark.read.parquet(os.path.join(out_dir, "panel")).select(
        "municipio_candidato", "ano", "total_candidatos", "total_aprovados", "total_matriculados", "taxa_aprovacao")


# ---------------------------------------------------------------- releases

TOTALS = ("total_candidatos", "total_aprovados", "total_matriculados")


def panel_editions(raw: DataFrame, region: Region, editions: range) -> DataFrame:
    """The funnel as known at the start of each edition's year, with what has changed since the edition before.

    An application counts from the first edition after its first copy landed. Each is counted once, and the
    editions are running totals of these counts.
    """
    landed = raw.groupBy("application_id").agg(F.min("landed_at").alias("_landed"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("_landed") / 86400).cast("int"))  # in UTC, whatever the session's zone
    since = F.greatest(F.year(day) + 1, F.lit(editions.start))
    new = funnel_panel(regional_applications(raw, region).join(landed, "application_id").withColumn("edicao", since), "edicao")
    grid = new.select("municipio_candidato", "ano").distinct().select("*", F.explode(F.sequence(F.lit(editions.start), F.lit(editions.stop - 1))).alias("edicao"))
    counts = grid.join(new, ["municipio_candidato", "ano", "edicao"], "left").fillna(0, list(TOTALS))
    upto = Window.partitionBy("municipio_candidato", "ano").orderBy("edicao")  # a row for each edition
    known = counts.select("edicao", "municipio_candidato", "ano", *[F.sum(t).over(upto).alias(t) for t in TOTALS], *[F.col(t).alias(f"_new_{t}") for t in TOTALS])
    is_new = F.col("total_candidatos") == F.col("_new_total_candidatos")
    revised = F.lit(False)
    for t in TOTALS:
        revised = revised | (F.col(f"_new_{t}") > 0)
    return known.filter("total_candidatos > 0").select(
        "edicao", "municipio_candidato", "ano", *TOTALS, F.col("_new_total_candidatos").alias("novos_candidatos"),
        F.when(is_new, "novo").when(revised, "revisto").otherwise("igual").alias("situacao"))


def admission_panel_releases(spark: SparkSession, root: str, editions: range = range(2015, 2028), out_dir: str | None = None) -> DataFrame:
    """Release the editions of the funnel together; readers see all of them or those of the run before."""
    out_dir = out_dir or scratch_path(spark, "admission_editions")
    panel = panel_editions(*load(spark, root), editions)
    release_table(panel, out_dir, "edicao")
    return read_release(spark, out_dir, panel.schema, "edicao").select(panel.columns)


# ---------------------------------------------------------------- quotas

def competition_type(micro: DataFrame) -> Column:
    """Quota by code (starts with L) in files that carry codes, else by the long description."""
    code = upper_trim("tp_cota")
    desc = F.upper(F.col("ds_mod_concorrencia"))
    by_desc = F.lit(False)
    for marker in cb.QUOTA_DESCRIPTION_MARKERS:
        by_desc = by_desc | F.coalesce(desc.contains(marker), F.lit(False))
    quota = F.when(F.col("_file_has_code"), F.coalesce(code.startswith("L"), F.lit(False))).otherwise(by_desc)
    return F.when(quota, F.lit(cb.QUOTA)).otherwise(F.lit(cb.OPEN))


def quota_panel(raw: DataFrame, applications: DataFrame) -> DataFrame:
    """Approved ``applications`` of the region by year, municipality and type of competition; ``raw`` tells which files carry codes."""
    # One row per delivered file: whether any of its rows carries a competition code.
    per_file = raw.groupBy("source_file").agg(F.max(F.col("tp_cota").isNotNull()).alias("_file_has_code"))
    micro = applications.filter(
        (F.col("is_aprovado") == 1) & F.col("ano").between(*STUDY_YEARS))
    typed = micro.join(per_file, "source_file", "inner").withColumn("tipo_concorrencia", competition_type(micro))
    return (typed.groupBy("ano", F.col("municipio_candidato").alias("municipio"), "tipo_concorrencia")
            .agg(F.count(F.lit(1)).alias("total_aprovados")))


def curate_quotas(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "quota_panel")
    write_table(quota_panel(T.read_table(spark, root, T.ADMISSIONS), region_microdata(spark, root)), out_dir)
    return spark.read.parquet(out_dir).select("ano", "municipio", "tipo_concorrencia", "total_aprovados")


def quota_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    per_type = quota_panel(T.read_table(spark, root, T.ADMISSIONS), region_microdata(spark, root)).groupBy("ano", "tipo_concorrencia").agg(
        F.sum("total_aprovados").cast("long").alias("total_aprovados"))
    year_total = F.sum("total_aprovados").over(Window.partitionBy("ano"))
    return per_type.withColumn("pct", round_half_even(100.0 * F.col("total_aprovados") / year_total, 1))


# ---------------------------------------------------------------- rates

def approval_rates_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    panel = admission_panel(spark, root).filter(F.col("ano").between(*STUDY_YEARS))
    per_muni = (panel.groupBy("municipio_candidato")
                .agg(F.sum("total_candidatos").cast("long").alias("candidatos"),
                     F.sum("total_aprovados").cast("long").alias("aprovados"))
                .filter(F.col("candidatos") > 0)
                .withColumn("taxa_pct", 100.0 * F.col("aprovados") / F.col("candidatos")))
    best = per_muni.select(F.min(F.struct((-F.col("taxa_pct")).alias("k"), F.col("municipio_candidato").alias("m")))
                           .getField("m")).scalar()
    worst = per_muni.select(F.min(F.struct(F.col("taxa_pct").alias("k"), F.col("municipio_candidato").alias("m")))
                            .getField("m")).scalar()
    flagged = per_muni.select("municipio_candidato", "candidatos", "aprovados", "taxa_pct",
                              F.coalesce(F.col("municipio_candidato") == best, F.lit(False)).alias("melhor"),
                              F.coalesce(F.col("municipio_candidato") == worst, F.lit(False)).alias("pior"))
    total = panel.agg(F.coalesce(F.sum("total_candidatos"), F.lit(0)).cast("long").alias("candidatos"),
                      F.coalesce(F.sum("total_aprovados"), F.lit(0)).cast("long").alias("aprovados"))
    total = total.select(F.lit("TOTAL").alias("municipio_candidato"), "candidatos", "aprovados",
                         F.coalesce(F.try_divide(100.0 * F.col("aprovados"), F.col("candidatos")), F.lit(0.0))
                         .alias("taxa_pct"),
                         F.lit(False).alias("melhor"), F.lit(False).alias("pior"))
    return flagged.unionByName(total)


def mean_of_yearly_approval_rates(spark: SparkSession, root: str) -> DataFrame:
    panel = admission_panel(spark, root).filter(F.col("ano").between(*STUDY_YEARS))
    return panel.groupBy("municipio_candidato").agg(
        F.sum("total_aprovados").cast("long").alias("total_aprovados"),
        round_half_even(100.0 * F.avg("taxa_aprovacao"), 2).alias("taxa_media_pct"))


# ---------------------------------------------------------------- courses and seats

def top_enrolled_courses(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    micro = region_microdata(spark, root).filter(F.col("is_matriculado") == 1)
    counts = (micro.select(upper_trim("nome_curso").alias("curso")).filter(F.col("curso").isNotNull())
              .groupBy("curso").agg(F.count(F.lit(1)).alias("matriculas")))
    top = counts.orderBy(F.col("matriculas").desc(), "curso").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("matriculas").desc(), "curso"))
    return top.select(rank.cast("int").alias("posicao"), "curso", "matriculas")


def approvals_by_course_area(spark: SparkSession, root: str) -> DataFrame:
    seats = T.read_table(spark, root, T.SEATS)
    # Course catalogue: one area per course name (bounded by the number of distinct courses).
    areas = seats.groupBy(upper_trim("nome_curso").alias("_ckey")).agg(F.min("area").alias("area"))
    approved = (region_microdata(spark, root).filter(F.col("is_aprovado") == 1)
                .withColumn("_ckey", upper_trim("nome_curso")))
    return (approved.join(areas, "_ckey", "left")
            .groupBy(F.coalesce("area", F.lit("Sem área")).alias("area"), "ano")
            .agg(F.count(F.lit(1)).alias("aprovados")))


def applicants_per_seat(spark: SparkSession, root: str) -> DataFrame:
    raw = T.read_table(spark, root, T.ADMISSIONS)
    seats = T.read_table(spark, root, T.SEATS)
    # Pre-aggregate applications to one row per offering before the join.
    apps = (application_rows(raw).filter(F.col("ano").isNotNull()).dropDuplicates(["application_id"])
            .groupBy("ano", F.col("ies").alias("nome_ies"), upper_trim("curso").alias("_ckey"))
            .agg(F.count(F.lit(1)).alias("_apps")))
    offered = seats.select("ano", "nome_ies", "nome_curso", "vagas", upper_trim("nome_curso").alias("_ckey"))
    joined = offered.join(apps, ["ano", "nome_ies", "_ckey"], "full")
    return joined.select(
        "ano", "nome_ies", F.coalesce("nome_curso", "_ckey").alias("nome_curso"),
        F.coalesce("_apps", F.lit(0)).cast("long").alias("candidatos"), "vagas",
        F.try_divide(F.coalesce("_apps", F.lit(0)).cast("double"), F.col("vagas")).alias("candidatos_por_vaga"))
