"""Language, toxicity, quality: trained on small texts that the tests make up."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from edupanel.llm.labelled_sample import labelled_sample
from edupanel.llm.language_id import fit_language_model, identify_language
from edupanel.llm.quality_classifier import fit_quality_model, score_quality
from edupanel.llm.quality_rules import Rule, measure_texts, order_rules, passes_all, text_rules
from edupanel.llm.toxicity import fit_toxicity_model, score_toxicity

ENGLISH = "the children walked along the river and thought about what they would say to their mother when the evening came"
FRENCH = "les enfants marchaient le long de la rivière et pensaient à ce qu'ils diraient à leur mère quand viendrait le soir"
ODD = [(1, None, 7), (2, "", 7), (3, " \n\t", 7), (4, "12 345 !?", 7), (4, "12 345 !?", 7), (None, "the river", None)]


def prose(seed, n=60, extra=()):
    r = random.Random(seed)
    words = ENGLISH.split() + FRENCH.split()
    return " ".join(r.choice(extra) if extra and r.random() < 0.15 else r.choice(words) for _ in range(n))


def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang_pred int")


def test_language_of_whole_texts(spark):
    model = fit_language_model({"en": [ENGLISH] * 3, "fr": [FRENCH] * 3})
    rows = [(1, "They thought about the evening. " * 2000), (2, "La mère marchait le soir"), (3, "THE RIVER AND THE CHILDREN")]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "fr", 3: "en"}
    assert all(0.5 <= r.lang_score <= 1 for r in found)


def test_language_is_learned_from_all_texts(spark):
    long = "the river " * 5000  # alone more than an automaton holds
    model = fit_language_model({"en": [long, ENGLISH], "fr": [FRENCH]})
    found = identify_language(spark.createDataFrame([(1, ENGLISH)], "doc_id long, text string"), model).first()
    assert found.lang_pred == "en" and found.lang_bits * len(ENGLISH) == pytest.approx(model.bits[0])  # a single phrase


def test_language_of_odd_rows(spark):
    model = fit_language_model({"en": [ENGLISH], "fr": [FRENCH]})
    found = identify_language(odd_docs(spark), model)
    assert sorted((r.doc_id or 0, r.lang_pred, r.lang_score > 0) for r in found.collect()) == [(0, "en", True), (1, "und", False), (2, "und", False), (3, "und", False), (4, "und", False), (4, "und", False)]
    assert identify_language(odd_docs(spark).limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_language(odd_docs(spark), fit_language_model({})).collect()} == {"und"}


@pytest.mark.parametrize("fit,score,column", [(fit_toxicity_model, score_toxicity, "toxicity_score"), (fit_quality_model, score_quality, "quality_score")])
def test_classifier_on_new_texts(spark, fit, score, column):
    marked = ("grobniak", "wurzelpest", "trottelkram")  # made-up insults
    rows = [(k % 2, prose(k, extra=marked if k % 2 else ()), 1) for k in range(600)]
    model = fit(pd.DataFrame(rows, columns=["label", "text", "weight"]))
    new = spark.createDataFrame([(k, prose(k, extra=marked if k % 2 else ())) for k in range(1000, 1200)], "doc_id long, text string")
    right = score(new, model).filter((F.col(column) >= 0.5) == (F.col("doc_id") % 2 == 1)).count()
    assert right >= 190
    odd = score(odd_docs(spark).withColumn(column, F.lit("x")), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r[column] <= 1 for r in odd)
    assert score(new.limit(0), model).count() == 0


def test_classifier_needs_both_labels(spark):
    one = pd.DataFrame({"label": [1, 1], "text": ["a", "b"], "weight": [1, 1]})
    assert fit_toxicity_model(one) is None and fit_quality_model(one) is None
    assert {r.quality_score for r in score_quality(odd_docs(spark), None).collect()} == {1.0}
    assert {r.toxicity_score for r in score_toxicity(odd_docs(spark), None).collect()} == {0.0}


def test_sample_is_bounded_and_stands_for_all(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('t', id) as text", "cast(id % 3 = 0 as int) as label")
    found = labelled_sample(docs, docs, "label", per_label=50)
    assert found.groupby("label").size().between(45, 50).all()
    assert found.groupby("label")["weight"].sum().to_dict() == {0: 2000, 1: 1000}


def test_text_measures(spark):
    window = "a b c d e f g h"
    rows = [(1, f"{window}\nx\n{window}\nx\n \n"), (2, None), (3, "\u00e9#*  \u00a0|\x0bz"), (4, "w " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure_texts(docs).collect()}
    assert found == {1: (18, 18, 0, 2, 18), 2: (0, 0, 0, 0, 0), 3: (3, 6, 3, 0, 0), 4: (10, 10, 0, 0, 10)}


def test_rule_order_changes_no_verdict(spark):
    docs = measure_texts(spark.createDataFrame([(1, ENGLISH), (2, "#### " * 30), (3, "NO NO NO! " * 9), (4, None)], "doc_id long, text string"))
    rules = text_rules()
    ordered = order_rules(docs, rules)
    assert {r.name for r in ordered} == {r.name for r in rules}
    verdicts = [{r.doc_id: r.v for r in docs.select("doc_id", passes_all(x).alias("v")).collect()} for x in (rules, ordered, rules[::-1])]
    assert verdicts[0] == verdicts[1] == verdicts[2] == {1: True, 2: False, 3: False, 4: True}
    assert order_rules(docs, [Rule("none", F.lit(False)), Rule("all", F.lit(True))])[0].name == "all"
