"""Bounded samples of labelled documents, which the trained operators learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its number written as text; null without a number."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def spread_sample(docs: DataFrame, id_col: str = "doc_id", most: int = 2000) -> DataFrame:
    """Up to ``most`` documents, spread evenly over all of them; documents without number aren't taken."""
    ids = docs.select(id_col).dropna()
    chosen = ids.groupBy(F.pmod(F.xxhash64(id_col), F.lit(most)).alias("_bucket")).agg(F.min_by(id_col, F.xxhash64(id_col, F.lit(1))).alias(id_col))
    return docs.join(F.broadcast(chosen.select(id_col)), id_col, "left_semi")  # `most` numbers


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", id_col: str = "doc_id", per_label: int = 1500, most_bytes: int = 1 << 20) -> pd.DataFrame:
    """Texts of up to ``per_label`` documents of each label, spread evenly over all labelled ones.

    For each label the labelled documents are dealt into ``per_label`` buckets by a hash of their number,
    and the one with the smallest second hash stands for its bucket. Only numbers and labels take part
    in this; texts are fetched for the chosen documents alone. Rows without label, number or text are
    left out, and so are texts of over ``most_bytes`` bytes, which bounds the memory that the sample needs. A
    document of several rows or labels counts once.

    Returns ``label``, ``text`` and ``weight``, the number of labelled documents that a row stands for.
    """
    rows = labels.select(F.col(label).alias("label"), F.col(id_col).alias("_id")).dropna()
    bucket = F.pmod(F.xxhash64("_id"), F.lit(per_label)).alias("_bucket")
    chosen = rows.groupBy("label", bucket).agg(F.min_by("_id", F.xxhash64("_id", F.lit(1))).alias("_id"), F.count("*").alias("weight"))
    # `per_label` short rows for each label, whatever the size of the table.
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("text")).filter(F.octet_length("text") <= most_bytes)
    found = texts.join(F.broadcast(chosen.drop("_bucket")), "_id").toPandas()
    return found.sort_values(["_id", "label", "text"]).drop_duplicates("_id", ignore_index=True)[["label", "text", "weight"]]
