"""Runs of repeated passages against brute force, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from edupanel.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS, collapse_runs, find_runs
from edupanel.llm.queries import run_digests


def plain_runs(words):
    """Every stretch in which words a period apart are equal, longest first in no order of discovery."""
    runs = []
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        end = period
        while end < len(words):
            start = end - period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            shorter = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, period))
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and not shorter:
                runs.append((start, length, period))
            end += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        passage = [rng.randint(0, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 12))]
        words += (passage * rng.randint(1, 12))[: rng.randint(1, 90)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        words = repetitive(rng)
        assert find_runs(words) == plain_runs(words)


def test_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [[f"w{w}é" for w in repetitive(rng)] for _ in range(60)]
    # Rare words around and between passages, blanks of several kinds, and texts without runs.
    texts += [["x"] * 23, ["x"] * 24, [*"ab" * 11, "a", "a", "b"], [f"n{i}" for i in range(50)], ["lead", *["a", "b", "c"] * 9, "tail", *["a", "b", "c"] * 9]]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None), (-1, ""), (-2, " \n")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert all(found[i]["runs"] == [] and found[i]["collapsed"] == "" for i in (None, -1, -2))


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30, 7, "x")], "doc_id int, text string, runs int, `odd name` string")
    row = collapse_runs(docs).first()
    assert (row["doc_id"], row["odd name"], row["collapsed"], len(row["runs"])) == (1, "x", "a", 1)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_digest_shows_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 8 + ["stop"] + ["d e"] * 13 + ["stop"] + ["f g"] * 13)
    row = run_digests(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 25, 26, 2, 13000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    lines = "0,24,3\n25,26,2\n52,26,2\n"
    assert row[0]["runs_sha256"] == spark.range(1).select(F.sha2(F.lit(lines), 256)).first()[0]
