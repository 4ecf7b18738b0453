"""Near duplicates and components, against brute force."""

import random

import numpy as np

from edupanel.llm import embedding_dedup, minhash_dedup
from edupanel.llm.components import connected_components
from edupanel.llm.embedding_dedup import cover_levels, linked_pairs, similar_vectors
from edupanel.llm.minhash_dedup import near_duplicates


def smallest_reached(nodes, linked):
    """The smallest node that each one reaches, by merging."""
    label = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(1, k) for k in range(2, 15)] + [(5, 5), (None, 3), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 1 for k in range(1, 15)} | {k: 20 for k in range(20, 41)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "CHUNK", 8)  # so that families are cut
    r = random.Random(3)
    base = [[f"w{r.randrange(400)}" for _ in range(60)] for _ in range(4)]
    texts = {}
    for k in range(120):
        words = list(base[k % 4])
        for _ in range(r.randrange(9)):
            words[r.randrange(60)] = f"new{r.randrange(999)}"
        texts[k] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \n", 203: "One", 204: "one", 205: "É a", 206: "é a", 207: texts[0].upper() + "  ", 208: "long " * 30000}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, component_id int")
    sets = {k: shingles(t, 2) for k, t in texts.items()}
    expected = smallest_reached(sorted(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(docs, width=2).collect()
    assert {x.id: (x.n_shingles, x.component_id, x.kept) for x in found} == {k: (len(sets[k]), expected[k], expected[k] == k) for k in texts}


def test_near_duplicates_of_odd_rows(spark):
    text = "the same words in every one of these rows"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text)], "doc_id long, text string")
    found = sorted(((r.id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(0, None, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_cover_tree_loses_no_pair():
    random = np.random.default_rng(1)
    centres = unit(random.normal(size=(12, 8)))
    x, y = (unit(centres[random.integers(12, size=n)] + random.normal(0, 0.08, (n, 8))) for n in (700, 500))
    levels = cover_levels(x)
    assert len(levels) > 2 and len(levels[-1][0]) == 700
    found = {(a, b) for left, right in linked_pairs(x, y, 0.9) for a, b in zip(left.tolist(), right.tolist(), strict=True)}
    assert found == set(zip(*(i.tolist() for i in np.nonzero(x @ y.T >= 0.9)), strict=True))


def test_levels_without_clusters_are_given_up_early(monkeypatch):
    measured = []
    monkeypatch.setattr(embedding_dedup, "_distances", lambda x, y, distances=embedding_dedup._distances: measured.append(len(y)) or distances(x, y))
    random = np.random.default_rng(6)
    x = unit(random.normal(size=(2000, 64)))
    assert [len(nodes) for nodes, _, _ in cover_levels(x)] == [1, 2000] and len(measured) < 100
    clusters = unit(np.repeat(x[:200], 10, axis=0) + random.normal(0, 0.01, (2000, 64)))
    kept = [len(nodes) for nodes, _, _ in cover_levels(clusters)]
    monkeypatch.setattr(embedding_dedup, "TRIAL", len(x))  # never early
    assert kept == [len(nodes) for nodes, _, _ in cover_levels(clusters)] and len(kept) > 2


def test_similar_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    random = np.random.default_rng(5)
    x = np.repeat(random.normal(size=(12, 4)), 20, axis=0) + random.normal(0, 0.2, (240, 4))  # clusters, so trees have several levels
    x = np.vstack([x, x[:9], x[:9] * 2])
    near = unit(x) @ unit(x).T >= 0.9
    label = smallest_reached(range(len(x)), lambda a, b: near[a, b])
    # Five vectors of another length share an id, and none is like another.
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(999, [float(i == k) for i in range(5)]) for k in range(5)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(k, int(near[k].sum()) - 1, label[k], label[k] == k) for k in range(len(x))] + [(999, 0, 999, True)] * 5


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(30, 6))
    x = np.vstack([x, x[:20] + random.normal(0, 0.25, (20, 6)), x[:5] * 3, x[:3]])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(100, None), (101, []), (102, [0.0] * 6), (103, [1.0, None] + [0.0] * 4), (104, [float("nan")] * 6), (105, [float("inf")] + [0.0] * 5), (106, [1.0, 2.0])]
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    near = unit(x) @ unit(x).T >= 0.9
    label = smallest_reached(range(len(x)), lambda a, b: near[a, b])
    assert found == {k: (int(near[k].sum()) - 1, label[k], label[k] == k) for k in range(len(x))} | {k: (0, k, True) for k, _ in odd}
