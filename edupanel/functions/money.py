"""Locale-formatted currency cells of the treasury reports.

The reports' rule: drop the first ``R$`` and the blanks after it, drop every ``.`` (taken as a
thousands mark), turn the first ``,`` into the decimal point and trim. A dash, an empty or null cell
and anything that is not then a plain decimal number read as 0. A cell written ``1234.56`` therefore
reads as 123456, which :func:`dot_decimal_cell` lets audits count.

Amounts are parsed to ``DECIMAL(38,10)`` so that sums do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edupanel.functions.text import strip_blanks

MONEY = "decimal(38,10)"
_PLAIN_DECIMAL = r"^-?(\d+\.?\d*|\.\d+)$"


def currency_text(col: Column) -> Column:
    """The cell after the cleaning rule, before the numeric check."""
    no_symbol = F.regexp_replace(col, r"^(.*?)R\$\s*", "$1")
    no_dots = F.regexp_replace(no_symbol, r"\.", "")
    one_point = F.regexp_replace(no_dots, r"^([^,]*),", "$1.")
    return strip_blanks(one_point)


def clean_currency(col: Column) -> Column:
    """Cleaned amount as ``DECIMAL(38,10)``; junk, dash, empty and null give 0."""
    text = currency_text(col)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def zero_cell(col: Column) -> Column:
    """True when the cell is read as 0 because it holds no number (null, blank, dash or junk)."""
    text = currency_text(col)
    return F.coalesce(strip_blanks(col) == "", F.lit(True)) | (text == "-") | ~text.rlike(_PLAIN_DECIMAL)


def dot_decimal_cell(col: Column) -> Column:
    """True when the cell is written with a decimal point (``1234.56``), read 100 times too large."""
    body = F.regexp_replace(strip_blanks(col), r"^R\$\s*", "")
    return F.coalesce(body.rlike(r"^-?\d+\.\d{2}$"), F.lit(False))
