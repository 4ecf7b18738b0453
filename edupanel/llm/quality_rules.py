"""Rules for the quality of a text, applied as a cascade that stops at the first failure.

A sample shows what each rule costs and how many documents it rejects. Rules that reject most for their
cost come first, so that most bad documents never reach the expensive ones. The order changes the
running time, never the verdict.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words.
_SPACE = r"\x20\x09-\x0D"
#: Length of the word windows that show repetition.
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        """The words under windows at these ascending positions."""
        widths = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeated(windows: Column) -> Column:
        """Positions of the windows with an equal one beside them once they are sorted."""
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["w"] == x["w"], F.lit(False))
        return _let(placed, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)), lambda x: x["at"])))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))
    count = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_let(repeated(w), covered))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(_let(hashes, windows), count))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of the whole text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words`` (words
    in windows of eight words that occur twice or more). Null texts count as empty. Columns of these
    names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(f"[^{_SPACE}]")))
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = docs.drop(*names, "_words").select("*", of_words.alias("_words"), F.regexp_count(whole, F.lit("[#*$%&|<>]")).alias("n_symbols"), of_lines.alias("n_dup_lines"))
    return measured.select("*", *(F.col(f"_words.{n}").alias(n) for n in ("n_words", "word_chars", "n_repeat_words"))).drop("_words").withColumns({n: F.col(n).cast("long") for n in names})


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def text_rules(text: str = "text") -> list[Rule]:
    """Rules on the measures of `measure_texts` and on the text itself; clean prose passes them all."""
    whole, words = F.coalesce(F.col(text), F.lit("")), F.col("n_words")
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern))
    return [
        Rule("word length", ~F.try_divide("word_chars", words).between(2, 15)),
        Rule("symbols", F.col("n_symbols") * 10 > words * 2),
        Rule("repeated lines", F.col("n_dup_lines") * 10 > F.size(F.split(whole, "\n")) * 3),
        Rule("capitals", count(r"\p{Lu}") * 2 > F.col("word_chars")),
        Rule("words without letters", count(rf"(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]+(?![^{_SPACE}])") * 10 > words * 4),
        Rule("repeated words", count(rf"(?<![^{_SPACE}])([^{_SPACE}]++)[{_SPACE}]+\1(?![^{_SPACE}])") * 10 > words * 2),
    ]


def order_rules(sample: DataFrame, rules: list[Rule], runs: int = 3) -> list[Rule]:
    """The rules by documents rejected for their cost, most first, as measured on ``sample``.

    A rule costs what the fastest of ``runs`` jobs takes longer than one that applies no rule, to the next power of
    two, so that chance doesn't change the order. Rules that reject nothing come last, the cheapest first.
    """

    def fastest(rejects: Column) -> tuple[float, int]:
        times = []
        for _ in range(runs):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    idle, _ = fastest(F.col(sample.columns[0]).isNull())
    ranks = {}
    for rule in rules:
        spent, rejected = fastest(rule.rejects)
        cost = 2.0 ** round(math.log2(max(spent - idle, idle / 8)))
        ranks[rule.name] = (-rejected / cost, cost, rule.name)
    return sorted(rules, key=lambda rule: ranks[rule.name])


def passes_all(rules: list[Rule]) -> Column:
    """True if no rule rejects a document; later rules aren't evaluated once one does. A null verdict rejects nothing."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    return verdict
