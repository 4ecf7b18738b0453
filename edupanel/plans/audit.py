"""Ingest audits: which delivered files feed curation, and what each file contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.text import first_year, fold
from edupanel.plans import admissions as adm
from edupanel.plans import exam
from edupanel.sources import tables as T

TXT_PASSED_OVER = "txt com csv no ano"
OFF_PATTERN = "nome fora do padrão"


def exam_file_selection(raw: DataFrame) -> DataFrame:
    """Per delivered exam file: folder year, whether it is selected and why not."""
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("nu_inscricao").alias("linhas_unicas"))
    src = F.col("source_file")
    files = per_file.select(
        "source_file", exam.folder_year(src).alias("ano"), exam.is_candidate_file(src).alias("_cand"),
        (exam.file_extension(src) == "csv").alias("_csv"), "linhas", "linhas_unicas")
    csv_years = (files.filter(F.col("_cand") & F.col("_csv")).select("ano").distinct()
                 .withColumn("_year_has_csv", F.lit(True)))
    files = files.join(F.broadcast(csv_years), "ano", "left")
    is_txt = exam.file_extension(src) == "txt"
    selected = F.col("_cand") & (F.col("_csv") | (is_txt & ~F.coalesce(F.col("_year_has_csv"), F.lit(False))))
    motivo = (F.when(selected, F.lit(None).cast("string"))
              .when(~F.col("_cand"), F.lit(OFF_PATTERN))
              .when(is_txt, F.lit(TXT_PASSED_OVER))
              .otherwise(F.lit(OFF_PATTERN)))
    return files.select("source_file", F.col("ano").cast("int"), selected.alias("selecionado"), motivo.alias("motivo"),
                        F.col("linhas").cast("long"), F.col("linhas_unicas").cast("long"))


def select_exam_files(spark: SparkSession, root: str) -> DataFrame:
    return exam_file_selection(T.read_table(spark, root, T.EXAM))


def _kept_per_file(kept: DataFrame, key: list[str], display: F.Column) -> DataFrame:
    """Rows kept per file, a key kept in several copies counting for the first file in name order."""
    owner = kept.groupBy(*key).agg(F.min("source_file").alias("source_file"),
                                   F.min_by(display, F.col("source_file")).alias("_muni"))
    return owner.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("linhas_mantidas"),
        F.array_join(F.array_sort(F.collect_set("_muni")), ", ").alias("municipios"))


def exam_file_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = exam.load_raw_exam(spark, root)
    region = exam.load_region_of(spark, root)
    rows = exam.select_delivered_rows(raw)
    kept = rows.filter(exam.practice_rule() & exam.all_present() & exam.in_region_any(region))
    kept_files = _kept_per_file(kept, ["nu_inscricao", "ano"], region.display(fold("no_municipio_esc")))
    files = exam_file_selection(raw)
    return (files.join(kept_files, "source_file", "left")
            .select(F.lit("exam").alias("feed"), "source_file", F.col("linhas").alias("linhas_lidas"),
                    F.coalesce("linhas_mantidas", F.lit(0)).cast("long").alias("linhas_mantidas"),
                    F.coalesce("municipios", F.lit("")).alias("municipios"),
                    F.when(F.col("motivo") == TXT_PASSED_OVER, F.col("motivo")).alias("motivo")))


def admission_file_audit(spark: SparkSession, root: str) -> DataFrame:
    raw, region = adm.load(spark, root)
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("linhas_lidas"))
    kept = adm.regional_applications(raw, region)
    kept_files = _kept_per_file(kept, ["application_id"], F.col("municipio_candidato"))
    return (per_file.join(kept_files, "source_file", "left")
            .select(F.lit("admissions").alias("feed"), "source_file", F.col("linhas_lidas").cast("long"),
                    F.coalesce("linhas_mantidas", F.lit(0)).cast("long").alias("linhas_mantidas"),
                    F.coalesce("municipios", F.lit("")).alias("municipios"),
                    F.when(first_year("source_file").isNull(), F.lit("sem ano")).alias("motivo")))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return exam_file_audit(spark, root).unionByName(admission_file_audit(spark, root))
