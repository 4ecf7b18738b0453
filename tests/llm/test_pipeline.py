"""Stages of the corpus pipeline on small tables that the tests make up."""

import random

from corpus_pipeline import distinct_documents, documents_in_known_languages

WORDS = {
    "en": "the children walked along river and thought about what they would say to their mother when evening came".split(),
    "fr": "les enfants marchaient le long de la rivière et pensaient à ce qu'ils diraient leur mère quand viendrait soir".split(),
}


def sentence(lang, seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[lang]) for _ in range(n))


def test_only_known_languages_stay(spark):
    r = random.Random(5)
    clean = [(k, sentence(lang, k), lang) for k, lang in enumerate(["en", "fr"] * 40)] + [(90, "The river", None), (91, "Mère", None)]
    clean.append((92, " ".join(sentence(lang, 92, 300) for lang in ("en", "fr", "en")), None))
    # Made-up texts in no labelled language: Finnish, Russian, Chinese, code and random letters.
    other = [
        "Lapset kävelivät jokea pitkin ja miettivät, mitä sanoisivat äidilleen illan tullen. " * 3,
        "Дети шли вдоль реки и думали о том, что скажут матери, когда наступит вечер. " * 3,
        "孩子们沿着河边走着，想着晚上来临时该对母亲说些什么。" * 5,
        "for (int i = 0; i < n; ++i) { buf[i] ^= key[i % len]; if (!buf[i]) break; } " * 3,
        "".join(r.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300)),
        "12 345 !?",
    ]
    docs = spark.createDataFrame(clean + [(100 + k, t, None) for k, t in enumerate(other)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in documents_in_known_languages(spark, docs, "").collect()) == [r[0] for r in clean]


def test_without_language_labels_all_letters_stay(spark):
    rows = [(1, "The river", None), (2, "漢字", None), (3, "12 345 !?", None), (4, "", None), (5, None, None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in documents_in_known_languages(spark, docs, "").collect()} == {1, 2, None}


def test_near_duplicates_go_by_row(spark):
    copied, other, third = (sentence("en", k) for k in (1, 2, 3))
    rows = [(7, copied), (7, other), (3, copied), (5, third), (5, third), (None, third), (None, sentence("fr", 4)), (None, sentence("fr", 4)), (8, None), (8, None)]
    kept = distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, other), (3, copied), (5, third), (None, sentence("fr", 4)), (8, None), (8, None)], key=str)
