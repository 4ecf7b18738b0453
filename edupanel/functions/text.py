"""Text normalisation for municipality names and free-text codes.

Spark has no Unicode normalisation function, so accent removal is done in two native steps: a
``translate`` table mapping precomposed Latin letters to their base letter (generated below from the
canonical decompositions in :mod:`unicodedata`), then removal of any remaining combining mark, which
covers text that arrives already decomposed. Both stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))

# White space at the ends of texts: spaces, tabs and line breaks.
_BLANKS = " \t\n\x0b\f\r"


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each precomposed letter to its base letter."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_blanks(col: Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends (``trim`` only removes spaces)."""
    return F.btrim(col, F.lit(_BLANKS))


def strip_accents(col: Column) -> Column:
    src, dst = accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")


def fold(col: Column | str) -> Column:
    """Join key of a name: accents removed, upper case, surrounding white space removed.

    Null stays null and the function is idempotent: ``fold(fold(x)) == fold(x)``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_blanks(F.upper(strip_accents(c)))


def upper_trim(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return strip_blanks(F.upper(c))


def report_name_key(col: Column | str) -> Column:
    """Name key of a municipality cell in a transfer report.

    Upper-cases and trims, removes a leading ``PREFEITURA MUNICIPAL DE`` or ``PREFEITURA DE`` (any
    run of blanks between the words), expands the abbreviations ``S.`` to ``SÃO`` and ``STA.`` to
    ``SANTA`` at the start, then folds.
    """
    c = upper_trim(col)
    c = F.regexp_replace(c, r"^PREFEITURA\s+(MUNICIPAL\s+)?DE\s+", "")
    c = F.regexp_replace(c, r"^STA\.\s*", "SANTA ")
    c = F.regexp_replace(c, r"^S\.\s*", "SÃO ")
    return fold(c)


def first_year(col: Column | str, pattern: str = r"(20\d\d)") -> Column:
    """The first year matching ``pattern`` in a file name, as an int; null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract(c, pattern, 1)
    return F.when(found != "", found.cast("int"))


def truthy_flag(col: Column | str, truthy: tuple[str, ...]) -> Column:
    """1 if the upper-cased, trimmed text is one of ``truthy``, else 0 (null included)."""
    return F.when(upper_trim(col).isin(*truthy), F.lit(1)).otherwise(F.lit(0))


# Answers that mean "approved" and "enrolled" in the application files.
APPROVED_TEXTS = ("S", "SIM", "TRUE", "1")
ENROLLED_TEXTS = ("EFETIVADA", "SIM", "S", "TRUE", "1")
