"""All reports and model results as delimited files, for readers outside Spark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.plans import access, admissions, analysis, exam, modelling, transfers, typology
from edupanel.session import materialize, scratch_path, share_results
from edupanel.sources.sinks import read_result_csv, write_result_csv

REPORTS = (
    exam.score_statistics_by_municipality, exam.headline_kpis, exam.municipality_score_extremes, exam.yearly_score_ci, exam.score_central_tendency,
    exam.score_box_stats, exam.score_histogram, exam.score_by_income_bin, exam.income_profile_by_network, exam.income_band_shares, exam.access_band_shares,
    admissions.quota_share_by_year, admissions.approval_rates_by_municipality, admissions.mean_of_yearly_approval_rates, admissions.top_enrolled_courses,
    admissions.approvals_by_course_area, transfers.transfers_by_year_wide, transfers.top_transfer_municipalities,
    analysis.indicator_panel, analysis.indicator_correlation_matrix, analysis.transfers_per_participant, analysis.score_vs_transfers_trend, analysis.significance_report,
    modelling.score_drivers_ridge, modelling.score_drivers_forest, modelling.model_test_metrics, typology.municipal_typology, access.access_outlook,
)


def _digest(rows: DataFrame) -> tuple:
    """Number and checksum of the rows in any order; a delimited file has no empty text besides null."""
    def plain(name: str, kind: str) -> Column:
        return F.nullif(F.col(name), F.lit("")) if kind == "string" else F.col(name)

    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*[plain(*c) for c in rows.dtypes]).cast("decimal(38,0)"))).first())


def write_result_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save each report as a file with a header, and read it back under the report's schema.

    Returns one row per report: its name, the file's folder, the rows written and read, and whether both are equal.
    """
    out_dir, rows = out_dir or scratch_path(spark, "results"), []
    with share_results():
        for report in REPORTS:
            table, path = materialize(report(spark, root)), os.path.join(out_dir, report.__name__)
            write_result_csv(table, path)
            written, read = _digest(table), _digest(read_result_csv(spark, path, table.schema))
            rows.append((report.__name__, path, written[0], read[0], written == read))
    return spark.createDataFrame(rows, "tabela string, caminho string, linhas_escritas long, linhas_lidas long, iguais boolean")
