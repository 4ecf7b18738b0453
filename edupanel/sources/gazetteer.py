"""The municipality gazetteer and the study region.

The gazetteer is a fixed national list (one row per municipality, a few thousand rows), so the
region drawn from it is small by construction and is used as literal sets and maps inside
expressions, which keeps the region filter a hash lookup inside the scan stage (no join, no shuffle).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.functions.text import fold, strip_blanks


@dataclass(frozen=True)
class Region:
    """The study region: folded keys and display names, in the region's list order."""

    keys: tuple[str, ...]
    names: tuple[str, ...]

    def contains(self, key: Column) -> Column:
        return key.isin(*self.keys)

    def display(self, key: Column) -> Column:
        """Display name of a folded key; null outside the region."""
        pairs = [F.lit(x) for kv in zip(self.keys, self.names) for x in kv]
        return F.try_element_at(F.create_map(*pairs), key)

    def first_contained(self, text: Column) -> Column:
        """Folded name of the first region municipality, in list order, that is a substring of ``text``."""
        def first(given: Column) -> Column:
            expr = F.when(given.isNull(), F.lit(None).cast("string"))
            for key in self.keys:
                expr = expr.when(given.contains(key), F.lit(key))
            return expr

        # As an argument, the text is computed once and not again for each name.
        return F.get(F.transform(F.array(text), first), F.lit(0))


def folded_gazetteer(municipalities: DataFrame) -> DataFrame:
    """Gazetteer with its folded name key ``chave``."""
    return municipalities.withColumn("chave", fold("name"))


def load_region(municipalities: DataFrame) -> Region:
    """Collect the region (``in_region``) in ``region_order``; bounded by the gazetteer's size."""
    rows = (
        municipalities.filter(F.col("in_region"))
        .select(fold("name").alias("key"), "name", "region_order")
        .orderBy(F.col("region_order").asc_nulls_last(), "key")
        .collect()
    )
    return Region(tuple(r["key"] for r in rows), tuple(r["name"] for r in rows))


#: Texts are cut into slices of up to this many characters to look for the beginnings of names.
SLICE = 8


def names_within(texts: DataFrame, names: DataFrame, whole_words: bool = False) -> DataFrame:
    """Every place where a name of ``names`` (column ``chave``) stands in a ``text`` of ``texts``, from position 1 (``inicio``).

    The first characters of a name must equal a slice of the text, which is an equality join, so the work
    doesn't grow with the number of names; what is found is then compared in full. With ``whole_words`` no
    letter or digit may touch the name. Blank names are found nowhere.
    """
    names = names.filter(strip_blanks("chave") != "").withColumn("_piece", F.left("chave", F.lit(SLICE)))
    lengths = sorted(r[0] for r in names.select(F.length("_piece")).distinct().collect())  # at most SLICE rows
    if not lengths:
        return texts.select("text", F.lit(1).alias("inicio")).join(names.drop("_piece"), F.lit(False))
    at = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)))
    slices = F.flatten(F.array(*[F.transform(at, lambda i: F.struct(i.alias("inicio"), F.substring("text", i, n).alias("_slice"))) for n in lengths]))
    cut = texts.select("text").distinct().select("text", F.inline(slices))
    found = cut.join(names, F.col("_slice") == F.col("_piece")).filter(F.substring("text", F.col("inicio"), F.length("chave")) == F.col("chave"))
    if whole_words:
        before = F.when(F.col("inicio") > 1, F.substring("text", F.col("inicio") - 1, 1))
        after = F.substring("text", F.col("inicio") + F.length("chave"), 1)
        found = found.filter(~F.concat(F.coalesce(before, F.lit("")), after).rlike(r"[\p{L}\p{N}]"))
    # Slices of several lengths meet at a place, but a name has only one of these lengths.
    return found.drop("_slice", "_piece")


def first_named(rows: DataFrame, text: Column, names: DataFrame, order: Callable[[], list[Column]], whole_words: bool = False) -> DataFrame:
    """Add ``municipio``, the name found in ``text`` that comes first by ``order`` (of ``inicio`` and the columns of ``names``); null if none is."""
    rows = rows.withColumn("_text", text)
    found = names_within(rows.select(F.col("_text").alias("text")), names, whole_words)
    first = found.groupBy("text").agg(F.min_by("chave", F.struct(*order())).alias("municipio"))
    return rows.drop("municipio").join(first, F.col("_text") == F.col("text"), "left").drop("_text", "text")
