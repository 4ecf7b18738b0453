"""Tables whose columns and types have drifted apart, combined by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, TimestampType

#: Types that hold every value of the ones before them.
_WIDER = ((ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType()), (DateType(), TimestampType()))


def common_type(types: Sequence[DataType]) -> DataType:
    """The narrowest type that holds the values of all: integers with fractions give doubles, anything else text."""
    found = set(types)
    if len(found) == 1:
        return found.pop()
    for family in _WIDER:
        if found <= set(family):
            return max(found, key=family.index)
    integers, fractions, _ = _WIDER
    return DoubleType() if found <= {*integers, *fractions} else StringType()


def union_relaxed(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of ``tables`` under the columns that any of them has, in order of first appearance.

    A column that a table lacks is null in its rows. Where types differ, each value goes straight from its
    own type to the common one, so that the integer 3 becomes the text ``3`` whatever the other tables hold.
    """
    types: dict[str, list[DataType]] = {}
    for table in tables:
        for field in table.schema.fields:
            types.setdefault(field.name, []).append(field.dataType)
    common = {name: common_type(found) for name, found in types.items()}

    def conformed(table: DataFrame) -> DataFrame:
        return table.select(*((F.col(f"`{n}`") if n in table.columns else F.lit(None)).cast(t).alias(n) for n, t in common.items()))

    return reduce(DataFrame.unionAll, map(conformed, tables))
