"""Tables that are replaced in one step, on small tables made up for the tests."""

import os

import pytest

from edupanel.plans import exam
from edupanel.sources import releases
from edupanel.sources.releases import read_release, release_table

SCHEMA = "ano int, n int"


def rows(spark, table, period=None):
    return sorted(map(tuple, read_release(spark, table, SCHEMA, period).select("ano", "n").collect()))


def test_chosen_periods_are_replaced_and_others_stay(spark, tmp_path):
    table = str(tmp_path / "table")
    assert rows(spark, table, "ano") == []
    release_table(spark.createDataFrame([(2020, 1), (2021, 2), (2022, 3)], SCHEMA), table, "ano")
    for _ in range(2):  # a rerun changes nothing
        release_table(spark.createDataFrame([(2021, 4)], SCHEMA), table, "ano", [2020, 2021, 2023])
        assert rows(spark, table, "ano") == [(2021, 4), (2022, 3)]
    release_table(spark.createDataFrame([], SCHEMA), table, "ano", [2021, 2022])
    assert rows(spark, table, "ano") == []
    release_table(spark.createDataFrame([(2024, 5)], SCHEMA), table, "ano", [2024])
    assert rows(spark, table, "ano") == [(2024, 5)]


def test_whole_tables_are_replaced(spark, tmp_path):
    table = str(tmp_path / "table")
    for content in ([(1, 1), (2, 2)], [(None, 3)], []):
        release_table(spark.createDataFrame(content, SCHEMA), table)
        assert rows(spark, table) == content


def test_a_stop_before_the_switch_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    release_table(spark.createDataFrame([(2020, 1)], SCHEMA), table, "ano")
    before = read_release(spark, table, SCHEMA, "ano")

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the data is written by then, but not yet listed
        patched.setattr(releases, "_append", stopped)
        with pytest.raises(KeyboardInterrupt):
            release_table(spark.createDataFrame([(2020, 9), (2021, 9)], SCHEMA), table, "ano")
    assert sum(f.startswith("folder=") for f in os.listdir(os.path.join(table, "data"))) == 2
    assert rows(spark, table, "ano") == [(2020, 1)]
    release_table(spark.createDataFrame([(2020, 9), (2021, 9)], SCHEMA), table, "ano")
    assert rows(spark, table, "ano") == [(2020, 9), (2021, 9)]
    # Who read the old release before the switch can go on with it.
    assert [tuple(r) for r in before.select("ano", "n").collect()] == [(2020, 1)]


def test_refreshed_years_equal_a_clean_run(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    raw, region = exam.load_raw_exam(spark, root), exam.load_region_of(spark, root)
    whole = exam.curate_exam_frame(raw, region)
    exam.release_exam_table(whole.filter("ano < 2018"), str(tmp_path))
    table = exam.refresh_years(raw, region, str(tmp_path), tuple(range(2018, 2023)))
    assert table.columns == whole.columns
    assert sorted(map(str, table.collect())) == sorted(map(str, whole.collect()))
