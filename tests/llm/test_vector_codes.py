"""Vector codes against plain k-means in NumPy, on vectors made up for the tests."""

import numpy as np

from edupanel.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors, parts, entries, rounds, scale=4096):
    whole = np.floor(np.asarray(vectors, np.float32).astype(float) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()
    for done in range(rounds + 1):
        away = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        nearest = away.argmin(axis=1)
        if done == rounds:
            return ["".join(f"{k:02x}" for k in row) for row in nearest], away.min(axis=1).sum(axis=1), books.swapaxes(0, 1)
        for p in range(parts):
            for k in range(books.shape[0]):
                if (nearest[:, p] == k).any():
                    books[k, p] = whole[nearest[:, p] == k, p].sum(axis=0) // (nearest[:, p] == k).sum()


def test_codes_equal_plain_kmeans(spark):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(size=(300, 12)) * rng.choice([0.1, 1, 5], size=(300, 1)))
    vectors[100:200] = vectors[7]  # a third of all vectors are copies
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    found, books = compress_vectors(spark.createDataFrame([tuple(r) for r in rows], SCHEMA), parts=4, entries=5, rounds=4)
    found = found.orderBy("vec_id").collect()
    codes, errors, plain_books = plain_codes(vectors, 4, 5, 4)
    assert [r["code"] for r in found] == codes
    assert [r["error"] for r in found] == errors.tolist()
    assert (books == plain_books).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [9.0, 9.0, 9.0], 2), (None, [1.0], None), (3, None, 1), (4, [1.0, None, 2.0], 1), (5, [nan, 1.0, 1.0], 1), (6, [-inf, 1.0, 1.0], 1), (7, [1e30, 0.0, 0.0], 1), (8, [], 1)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=16)
    assert found.columns == ["vec_id", "label", "code", "error"]
    # Each vector is an entry of its own; those with the same id keep their rows, and short ones end in zeros.
    assert books.shape == (2, 5, 2)
    assert sorted((r["vec_id"] or 0, r["label"] or 0, r["error"]) for r in found.collect()) == [(0, 0, 0), (1, 1, 0), (1, 2, 0), (7, 1, 0), (8, 1, 0)]


def test_columns_with_clashing_names_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 1.0], "old", 5)], "vec_id int, embedding array<double>, code string, error int")
    assert [tuple(r) for r in compress_vectors(rows, parts=2)[0].collect()] == [(1, "0000", 0)]
    none, books = compress_vectors(rows.limit(0), parts=2)
    assert none.columns == ["vec_id", "code", "error"] and none.collect() == [] and books.size == 0
