import math
import os
import tempfile

import pytest

from edupanel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8",
                                           "spark.checkpoint.dir": tempfile.mkdtemp(prefix="edupanel-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default: the tests need real tables)."""
    return os.environ["TEST_DATA_DIR"]


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(left, right, rel=1e-9, abs_=1e-9):
    """Compare two lists of tuples as bags, with a tolerance on floats."""
    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in r)

    left, right = sorted(left, key=key), sorted(right, key=key)
    if len(left) != len(right):
        return False
    return all(len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b)) for a, b in zip(left, right))
