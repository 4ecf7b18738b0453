"""Toxicity by compression distance.

One Zstandard dictionary is trained on ordinary text, another on what sets toxic text apart. Each short
window of a document is compressed twice: with the ordinary dictionary alone, and with both. Where the
toxic dictionary saves more bytes than chance would, the window speaks for toxicity; thresholds
calibrated on documents kept out of the dictionaries turn the savings into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.text_blocks import blocks

#: Bytes of a window, and how far it reaches into the next one.
WINDOW, OVERLAP = 64, 12
#: Savings of so many bytes in a window are chance.
CHANCE = 2
ORDINARY_BYTES, TOXIC_BYTES, LEVEL = 32 << 10, 2 << 10, 3
#: A characteristic word follows at least so many different words, and is so many times likelier in toxic text.
LEAST_CONTEXTS, RATIO = 12, 8


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


class _Windows:
    """The two compressors of a model."""

    def __init__(self, model: ToxicityModel) -> None:
        # Of equal length, so that a match in the ordinary part costs the same in both.
        self.plain, self.both = (self._compressor(model.ordinary + x) for x in (bytes(len(model.toxic)), model.toxic))

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def features(self, text: str) -> tuple[float, float, float]:
        """Of a text's windows: the total savings beyond chance, set against their number; the largest savings; their number."""
        data = text.lower().encode()
        plain, both = self.plain.compress, self.both.compress
        saved = [len(plain(w)) - len(both(w)) for w in (data[i : i + WINDOW + OVERLAP] for i in range(0, max(1, len(data) - OVERLAP), WINDOW))]
        total = sum(x - CHANCE for x in saved if x > CHANCE)
        return np.log1p(total / len(saved) ** 0.7), float(np.clip(max(saved), 0, 12)), np.log(len(saved))


def _contexts(texts: list[str]) -> Counter:
    """How many different words each word follows; copies of a passage add nothing."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip(["", *words], words, strict=False))
    return Counter(word for _, word in pairs)


def _train_dictionary(size: int, samples: list[bytes], **parameters: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    joined = b"".join(samples)
    if len(samples) < 100 or len(joined) < 10 * size:
        return joined[-size:]
    return zstandard.train_dictionary(size, samples, **parameters).as_bytes()


def fit_toxicity_model(sample: pd.DataFrame, seed: int = 7) -> ToxicityModel | None:
    """Fit on rows of ``label`` (1 toxic, 0 ordinary), ``text`` and ``weight``; None unless both labels occur."""
    if sample["label"].nunique() < 2:
        return None
    sample = sample.sample(frac=1, random_state=seed)
    calibrating = sample.groupby("label").cumcount() % 3 == 0
    training = sample[~calibrating] if sample[~calibrating]["label"].nunique() == 2 else sample
    toxic, ordinary = (training.loc[training["label"] == k, "text"].tolist() for k in (1, 0))
    in_toxic, in_ordinary = _contexts(toxic), _contexts(ordinary)
    share = sum(in_toxic.values()) / max(1, sum(in_ordinary.values()))
    least = max(2, min(LEAST_CONTEXTS, len(toxic) // 50))
    telling = {w for w, n in in_toxic.items() if n >= least and n > RATIO * share * (in_ordinary[w] + 0.5)}
    kept = [" " + " ".join(w for w in t.lower().split() if w in telling) + " " for t in toxic]
    pieces = [data[i : i + 256] for data in (t.lower().encode() for t in ordinary) for i in range(0, len(data), 256)]
    pieces = [pieces[i] for i in np.random.default_rng(seed).permutation(len(pieces))[:20_000]]
    model = ToxicityModel(_train_dictionary(ORDINARY_BYTES, pieces, k=48, d=8), _train_dictionary(TOXIC_BYTES, [k.encode() for k in kept if len(k) > 8], k=16, d=6), np.zeros(4))
    held = sample[calibrating]
    model.weights = _calibrate(_features(model, held["text"]), held["label"].to_numpy(float), held["weight"].to_numpy(float))
    return model


def _features(model: ToxicityModel, texts) -> np.ndarray:
    windows = _Windows(model)
    return np.array([(1.0, *windows.features(text or "")) for text in texts]).reshape(-1, 4)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; rows count by the documents that they stand for."""
    weight = weight / weight.mean()
    w = np.zeros(x.shape[1])
    ridge = penalty * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ w)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_scores(model: ToxicityModel, texts) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(model, texts) @ model.weights, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``toxicity_score``, the probability of label 1, from all windows of the whole text.

    Null texts are scored as empty ones. Without a model every document gets 0. A column of this name
    is replaced.
    """
    docs = docs.drop("toxicity_score")
    scored = docs.select("*", F.lit(0.0).alias("toxicity_score"))
    if model is None:
        return scored
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            scores = toxicity_scores(sent.value, batch[text].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "toxicity_score"])

    return docs.mapInArrow(score, scored.schema)
