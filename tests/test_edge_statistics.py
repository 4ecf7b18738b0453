"""Statistics of data without spread, tails far out, and writes of whole periods."""

import os

import pytest
from edupanel.operators.aggregates import density_curves


def test_density_of_equal_values_is_null(spark):
    rows = [("a", 5.0), ("a", 5.0), ("b", 1.0), ("b", 3.0)]
    found = density_curves(spark.createDataFrame(rows, "rede string, nota double"), "rede", "nota", points=3).collect()
    assert {r["rede"]: r["densidade"] is None for r in found} == {"a": True, "b": False}
