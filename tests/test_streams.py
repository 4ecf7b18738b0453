"""Streams that are stopped and started again give what one run over all rows gives."""

import os
import time

import pytest
from pyspark.sql import functions as F

from edupanel.plans import admissions, exam
from edupanel.streaming import admission_funnel, exam_ingest


def land(table, landing, part, parts=4):
    """Write one part of the rows; copies of a row land in different parts."""
    table.filter(F.pmod(F.hash("landed_at", F.monotonically_increasing_id()), F.lit(parts)) == part).write.mode("append").parquet(landing)


def stop_midway(queries):
    """Let continuous queries complete some files, then stop them wherever they are."""
    until = time.time() + 60
    while time.time() < until and not all(q.recentProgress for q in queries):
        time.sleep(0.1)
    for q in queries:
        q.stop()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_exam_stream(spark, root, tmp_path):
    raw, region = spark.read.parquet(f"{root}/exam_records.parquet"), exam.load_region_of(spark, root)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for part in (0, 1):
        land(raw, landing, part)
    stop_midway(exam_ingest.start_exam_stream(spark, landing, raw.schema, region, state, files_per_batch=1, available_now=False))
    for part in (2, 3):
        land(raw, landing, part)
    for _ in range(2):  # a start without new files changes nothing
        for query in exam_ingest.start_exam_stream(spark, landing, raw.schema, region, state):
            query.awaitTermination()
    found, whole = exam_ingest.current_exam_table(spark, state), exam.curate_exam_frame(raw, region)
    assert found.columns == whole.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_late_files_change_which_rows_count(spark, root, tmp_path):
    """Rows made up for the test: a year known from a .txt file alone, until a .csv file with the practice flag lands."""
    raw, region = spark.read.parquet(f"{root}/exam_records.parquet"), exam.load_region_of(spark, root)
    some = raw.filter("tp_presenca_cn + tp_presenca_ch + tp_presenca_lc + tp_presenca_mt = 4").limit(1).withColumns({"no_municipio_esc": F.lit(region.names[0]), "nu_ano": F.lit(2019)})

    def row(number, kind, flag, stage):
        return some.withColumns({"nu_inscricao": F.lit(number).cast("long"), "source_file": F.lit(f"microdados_exame_2019/DADOS/MICRODADOS_EXAME_2019.{kind}"),
                                 "in_treineiro": F.lit(flag).cast("int"), "tp_st_conclusao": F.lit(stage)})

    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    for rows in (row(1, "txt", None, 1).union(row(2, "txt", None, 3)), row(3, "csv", None, 3).union(row(4, "csv", None, 1)), row(5, "csv", 0, 3).union(row(6, "csv", 1, 1))):
        rows.select(raw.columns).write.mode("append").parquet(landing)
        for query in exam_ingest.start_exam_stream(spark, landing, raw.schema, region, state):
            query.awaitTermination()
        seen.append(sorted(r["nu_inscricao"] for r in exam_ingest.current_exam_table(spark, state).collect()))
    assert seen == [[1], [4], [5]]


def test_admission_stream(spark, root, tmp_path):
    raw, region = admissions.load(spark, root)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(raw, landing, 0)
    stop_midway([admission_funnel.start_admission_stream(spark, landing, raw.schema, region, state, files_per_batch=1, available_now=False)])
    for part in (1, 2, 3):
        land(raw, landing, part)
    admission_funnel.start_admission_stream(spark, landing, raw.schema, region, state).awaitTermination()
    whole = admissions.funnel_panel(admissions.regional_applications(raw, region))
    assert sorted(map(str, admission_funnel.current_panel(spark, state).select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def batches_with_rows(queries):
    for query in queries:
        query.awaitTermination()
    return [sum(p["numInputRows"] > 0 for p in query.recentProgress) for query in queries]


def test_many_small_application_files_are_one_batch(spark, root, tmp_path):
    raw, region = admissions.load(spark, root)
    raw.limit(60).repartition(20).write.parquet(str(tmp_path / "landing"))
    assert batches_with_rows([admission_funnel.start_admission_stream(spark, str(tmp_path / "landing"), raw.schema, region, str(tmp_path / "state"))]) == [1]


def test_many_small_exam_files_are_one_batch(spark, root, tmp_path):
    raw, region = spark.read.parquet(f"{root}/exam_records.parquet"), exam.load_region_of(spark, root)
    raw.limit(60).repartition(20).write.parquet(str(tmp_path / "landing"))
    assert batches_with_rows(exam_ingest.start_exam_stream(spark, str(tmp_path / "landing"), raw.schema, region, str(tmp_path / "state"))) == [1, 1]
