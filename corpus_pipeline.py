"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and writes its result as Parquet, from
which the next one reads; a stage that fails can be run again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.byte_bpe import read_ranks
from edupanel.llm.labelled_sample import fold, labelled_sample
from edupanel.llm.language_id import identify_language, train_language_model
from edupanel.llm.minhash_dedup import near_duplicates
from edupanel.llm.packing import pack_documents
from edupanel.llm.quality_classifier import fit_quality_model, score_quality
from edupanel.session import materialize
from edupanel.sources.tables import read_table

#: Documents less likely to be good than this are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, root, "labels").filter(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality_model(labelled_sample(docs, labels, "quality")))
    return scored.filter(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that labelled documents have; other languages, code and random letters go.

    Where no document has a language label, all that have letters stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, model).filter("lang_known").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, as a ``doc_id`` may be missing or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = near_duplicates(rows, id_col="_row").select(F.col("id").alias("_row"), "component_id")
    found = materialize(found.join(rows.select("_row", "doc_id"), "_row"))
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(found.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as pieces of sequences of 2048 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, ranks).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", documents_in_known_languages),
    ("near-duplicate removal", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
