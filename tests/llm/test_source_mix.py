"""Source mixes against targets worked out by hand, on small tables made up for the tests."""

import pytest

from edupanel.llm.source_mix import capped_targets, mix_sources

ROWS = "doc_id long, source string, size long"
WEIGHTS = "source string, weight int"


def test_excess_is_dealt_out_until_no_source_is_above_its_limit(spark):
    # 200 words are wanted. The first shares, 100, 50 and 50, are above the limit of a; its excess of 80 brings b to its limit too.
    sources = spark.createDataFrame([("a", 10, 2), ("b", 30, 1), ("c", 160, 1), ("none", 0, 1)], "source string, size long, weight int")
    found = {r["source"]: r["target"] for r in capped_targets(sources, 1.0, 2).collect()}
    assert found == {"a": 20.0, "b": 60.0, "c": 120.0, "none": 0.0}


def test_targets_are_met_exactly(spark):
    rows = [(i, "big", 7) for i in range(300)] + [(1000 + i, None, i % 5) for i in range(100)] + [(2000, "small", 3), (2001, "small", None), (2001, "small", 4), (2001, "small", 4)]
    weights = spark.createDataFrame([("big", 1), ("small", 100), (None, 1)], WEIGHTS)
    table = spark.createDataFrame(rows, ROWS)
    found = mix_sources(table, weights, share=0.5).collect()
    assert len(found) == len(rows)
    for source, target in (("big", None), ("small", 22), (None, None)):
        of_source = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in of_source} == {sum(r["size"] for r in of_source)}
        assert sum(r["taken"] for r in of_source) == round(of_source[0]["target"]) == (target or round(of_source[0]["target"]))
        repeats = round(of_source[0]["target"]) // of_source[0]["source_size"]
        assert all(repeats * r["size"] <= r["taken"] <= min(repeats + 1, 2) * r["size"] for r in of_source)
        assert sum(r["taken"] % r["size"] > 0 for r in of_source if r["size"]) <= 1  # one document in part at most
    assert sorted(map(str, mix_sources(table.repartition(7), weights, share=0.5).collect())) == sorted(map(str, found))
    other = mix_sources(table, weights, share=0.5, seed=1).collect()
    assert {r["doc_id"] for r in other if r["taken"]} != {r["doc_id"] for r in found if r["taken"]}


def test_sources_without_weight_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", 10, 0.5), (2, "b", 10, 0.5), (None, "c", 10, 0.5)], ROWS + ", taken double")
    weights = spark.createDataFrame([("a", 1), ("b", None), ("z", 9)], WEIGHTS)
    assert sorted((r["source"], r["taken"]) for r in mix_sources(table, weights, share=3.0).collect()) == [("a", 20), ("b", 0), ("c", 0)]
    assert mix_sources(table.limit(0), weights).collect() == []
    assert [r["taken"] for r in mix_sources(table.withColumn("size", table["size"] * 0), weights).collect()] == [0, 0, 0]


@pytest.mark.parametrize("share", [0.0, 1.0, 2.0])
def test_shares(spark, share):
    table = spark.createDataFrame([(i, f"s{i % 4}", i % 11) for i in range(200)], ROWS)
    weights = table.select("source").distinct().selectExpr("source", "1 as weight")
    found = mix_sources(table, weights, share=share).collect()
    assert abs(sum(r["taken"] for r in found) - share * sum(r["size"] for r in found)) <= 2
