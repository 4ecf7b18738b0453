"""Document quality from random-indexing word vectors and a small neural network.

Every word has a random sparse index vector. A word's own vector is the sum of the index vectors found
around it in the labelled documents. A document is the mean and the spread of its words' vectors and the
share of words that repeat the one before; from these a two-layer network predicts the label. A
temperature fitted on documents kept out of the training turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.text_blocks import blocks, pretoken_offsets, text_bytes, words_between

DIMENSIONS = 16
#: Words seen less often in the sample share the vector of their shape.
LEAST_COUNT = 5
#: Neighbours on each side that make up a word's context.
REACH = 2


@dataclass
class QualityModel:
    words: dict[bytes, int]  #: the row of each word's or shape's vector
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _shape(word: bytes) -> bytes:
    """What an unknown word looks like: the case of its letters, digits, blanks or its first sign."""
    core = word.strip()
    if not core:
        return b"\0blank"
    text = core.decode()
    if text.isalpha():
        return b"\0upper" if text.isupper() and len(text) > 1 else b"\0title" if text[0].isupper() else b"\0lower"
    return b"\0digits" if text.isnumeric() else b"\0sign" + core[:1]


def _encode(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Each word as a position in the list of distinct words, and where each text's words begin."""
    data, rows = text_bytes(texts)
    offsets = pretoken_offsets(data, rows)
    found = words_between(data, offsets).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_pylist(), np.searchsorted(offsets, rows)


def _features(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Mean and spread of each text's word vectors, its share of repeating words and its length's logarithm."""
    codes, distinct, limits = _encode(texts)
    known = model.words
    rows = np.fromiter((known[w] if w in known else known.get(_shape(w), 0) for w in distinct), np.int64, len(distinct))[codes]
    counts = np.diff(limits)
    repeats = np.zeros(len(codes), np.float32)
    repeats[1:] = codes[1:] == codes[:-1]
    sums = np.zeros((len(counts), 2 * DIMENSIONS + 1), np.float32)
    full = counts > 0
    if full.any():
        columns = [*model.vectors.T, *(model.vectors**2).T]
        begins = limits[:-1][full]
        for k, column in enumerate(columns):
            sums[full, k] = np.add.reduceat(column[rows], begins)
        sums[full, -1] = np.add.reduceat(repeats, begins)
    mean = sums / np.maximum(counts, 1)[:, None]
    spread = np.sqrt(np.maximum(mean[:, DIMENSIONS:-1] - mean[:, :DIMENSIONS] ** 2, 0))
    return np.hstack([mean[:, :DIMENSIONS], spread, mean[:, -1:], np.log1p(counts)[:, None]])


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def quality_scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    _, logit = _forward(model.layers, (_features(model, texts) - model.centre) / model.scale)
    return 1 / (1 + np.exp(-np.clip(logit / model.temperature, -30, 30)))


def _word_vectors(texts: pa.Array, random: np.random.Generator) -> tuple[dict[bytes, int], np.ndarray]:
    codes, distinct, limits = _encode(texts)
    counts = np.bincount(codes, minlength=len(distinct))
    names: dict[bytes, int] = {b"": 0}
    row = np.array([names.setdefault(w if n >= LEAST_COUNT else _shape(w), len(names)) for w, n in zip(distinct, counts, strict=True)], np.int64)
    for word in distinct:
        names.setdefault(_shape(word), len(names))
    words = row[codes]
    index = random.choice(np.array([-1, 0, 1], np.float32), (len(names), DIMENSIONS), p=[1 / 6, 2 / 3, 1 / 6])
    vectors = index.copy()  # a word counts as its own context once
    text_of = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    for step in range(1, REACH + 1):
        same = text_of[step:] == text_of[:-step]
        left, right = words[:-step][same], words[step:][same]
        for k in range(DIMENSIONS):
            vectors[:, k] += np.bincount(left, index[right, k], len(names)) + np.bincount(right, index[left, k], len(names))
    return names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def fit_quality_model(sample: pd.DataFrame, hidden: int = 32, epochs: int = 60, seed: int = 7) -> QualityModel | None:
    """Fit on rows of ``label`` (0 or 1), ``text`` and ``weight``; None unless both labels occur."""
    if sample["label"].nunique() < 2:
        return None
    random = np.random.default_rng(seed)
    sample = sample.sample(frac=1, random_state=seed)
    texts = pa.array(sample["text"], pa.large_string())
    words, vectors = _word_vectors(texts, random)
    model = QualityModel(words, vectors.astype(np.float32), np.zeros(1), np.ones(1), [], 1.0)
    x, y = _features(model, texts), sample["label"].to_numpy(np.float32)
    weight = (sample["weight"] / sample["weight"].mean()).to_numpy(np.float32)
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.centre) / model.scale
    kept_out = np.arange(len(x)) % 5 == 0
    if len(set(y[~kept_out])) < 2:
        kept_out[:] = False
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, t = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    train = np.flatnonzero(~kept_out)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 64)):
            active, logit = _forward(layers, x[rows])
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (active > 0)
            t += 1
            for p, g, m, v in zip(layers, [x[rows].T @ back, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)], first, second, strict=True):
                g = g + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    # The labels' true shares enter with the temperature, on documents that the network has not seen.
    judged = kept_out if kept_out.any() else ~kept_out
    share = np.average(y, weights=weight)
    layers[3] = layers[3] + np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    _, logit = _forward(layers, x[judged])
    loss = lambda t: np.average(np.logaddexp(0, np.where(y[judged] > 0, -logit, logit) / t), weights=weight[judged])
    model.layers, model.temperature = layers, float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability of label 1, from the whole text.

    Null texts are scored as empty ones. Without a model every document gets 1, so that nothing is
    held against it. A column of this name is replaced.
    """
    docs = docs.drop("quality_score")
    scored = docs.select("*", F.lit(1.0).alias("quality_score"))
    if model is None:
        return scored
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, 4 << 20):
            scores = quality_scores(sent.value, batch[text])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, scored.schema)
