"""Language identification by cross-parsing entropy.

For each language the suffix automaton of a labelled text recognises every substring of that text. A
document is cut, from left to right, into the longest phrases that the automaton knows; text in the
automaton's own language needs few, long phrases. The number of phrases, each worth the logarithm of
the labelled text's length in bits, estimates the cross entropy, and the smallest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.labelled_sample import labelled_sample
from edupanel.llm.text_blocks import LETTER, blocks, byte_classes, text_bytes

UNKNOWN = "und"
#: Symbols of the automata: 0 pads short pieces, 1 is any byte but a letter's.
PAD, GAP = 0, 1
#: Documents are parsed in pieces of so many bytes, all pieces of a block side by side.
PIECE = 256
#: Text in a known language costs at most so many times what is usual there, and some phrases more by chance.
MOST_COST, CHANCE_PHRASES = 1.5, 12


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  #: the symbol of each byte
    steps: list[np.ndarray]  #: by language: the next state by state and symbol
    restarts: list[int]  #: by language: states from this one on begin a new phrase
    bits: list[float]  #: by language: the cost of a phrase
    usual: dict[str, float] = field(default_factory=dict)  #: by language: bits per byte of labelled texts outside the automata


def _automaton(text: np.ndarray, n_symbols: int) -> tuple[np.ndarray, int]:
    """The suffix automaton of ``text`` as a table of steps that never fail.

    A symbol that ends the longest match leads to the state after that symbol alone, in a copy
    numbered from the second result on, so that the number of phrases is the number of such states met.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    n = len(following)
    table = np.tile(np.arange(n, n + n_symbols, dtype=np.int32), (n + n_symbols, 1))
    for state, steps in enumerate(following):
        table[state, list(steps)] = list(steps.values())
    for symbol in range(n_symbols):
        table[n + symbol] = table[following[0].get(symbol, 0)]
    table[:, PAD] = 0
    return table, n


def _equal_shares(texts: list[str], size: int) -> bytes:
    """The beginnings of all texts in at most ``size`` bytes; what short texts leave over goes to the longer ones."""
    parts = [t.lower().encode() + b"\n" for t in texts if t]
    share = left = size
    for k, length in enumerate(sorted(map(len, parts))):
        share = left // (len(parts) - k)
        if length > share:
            break
        left -= length
    else:
        share = size
    return b"".join(p[:share] for p in parts)


def fit_language_model(texts: dict[str, list[str]], text_bytes_each: int = 32 << 10) -> LanguageModel:
    """Build the automata, each from at most ``text_bytes_each`` bytes, dealt out evenly to its language's texts."""
    joined = {k: _equal_shares(v, text_bytes_each) for k, v in sorted(texts.items()) if any(v)}
    letters = {b for t in joined.values() for b in t if b >= 0x80 or chr(b).isalpha()}
    symbols = np.full(256, GAP, np.uint8)
    symbols[sorted(letters)] = np.arange(len(letters)) + GAP + 1
    made = [_automaton(symbols[np.frombuffer(t, np.uint8)], len(letters) + GAP + 1) for t in joined.values()]
    return LanguageModel(list(joined), symbols, [t for t, _ in made], [n for _, n in made], [float(np.log2(len(t) + 1)) for t in joined.values()])


def phrase_bits(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The estimated size in bits of each text (row) given each language (column), and with the best one for each piece.

    In the second result, letters whose bytes no labelled text has count in full.
    """
    data, rows = text_bytes(pc.utf8_lower(texts))
    sizes = np.diff(rows)
    pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    begins = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE + rows[owner]
    at = begins + np.arange(PIECE)[:, None]  # a column for each piece
    grid = np.where(at < rows[owner + 1], model.symbols[data[np.minimum(at, len(data) - 1)]], PAD) if len(owner) else np.zeros((0, 0), np.uint8)
    found, least = np.zeros((len(sizes), len(model.languages))), np.full(len(owner), np.inf)
    for k, (table, restart, bits) in enumerate(zip(model.steps, model.restarts, model.bits, strict=True)):
        flat, width = table.ravel(), table.shape[1]
        state, phrases = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
        for symbols in grid:
            state = flat[state * width + symbols]
            phrases += state >= restart
        found[:, k] = (np.bincount(owner, phrases, len(sizes)) + pieces) * bits  # every piece begins a phrase
        least = np.minimum(least, (phrases + 1) * bits)
    foreign = np.concatenate([[0], np.cumsum((model.symbols[data] == GAP) & (byte_classes(data) == LETTER))])
    return found, np.bincount(owner, least, len(sizes)) + 8 * np.diff(foreign[rows])


def usual_cost(model: LanguageModel, texts: dict[str, list[str]]) -> dict[str, float]:
    """The median bits per byte of each language's ``texts``, which should not be those of the automata."""
    found = {}
    for language, some in texts.items():
        some = pa.array([t for t in some if t], pa.string())
        if language in model.languages and len(some):
            found[language] = float(np.median(phrase_bits(model, some)[0][:, model.languages.index(language)] / pc.binary_length(some).to_numpy()))
    return found


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score``, ``lang_bits`` and ``lang_known`` to the documents.

    ``lang_pred`` is the language with the smallest cross entropy (the first by name among equals), or
    ``und`` for a null text, one without any letter, or a model that knows no language. ``lang_score``
    is the share of that language if each is weighed by two to the power of minus its bits, 0 for
    ``und``. ``lang_bits`` is the cross entropy in bits per byte of the text. ``lang_known`` is false for
    ``und`` and for texts that cost far more than is usual in the predicted language, such as those in
    other languages, code and random letters; a text may mix languages that the model knows. Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_bits", "lang_known")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = pa.schema([("lang_pred", pa.string()), ("lang_score", pa.float64()), ("lang_bits", pa.float64()), ("lang_known", pa.bool_())])
    # A language with too few texts to have a usual cost gets the largest one of the others.
    largest = max(model.usual.values(), default=np.inf)
    most = MOST_COST * np.array([model.usual.get(k, largest) for k in model.languages])
    chance = CHANCE_PHRASES * np.array(model.bits)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in blocks(batches, text):
            texts = batch[text]
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if known.languages:
                bits, mixed = phrase_bits(known, texts)
                best = bits.argmin(axis=1)
                least = bits.min(axis=1)
                score = 1 / np.exp2(least[:, None] - bits).sum(axis=1)
                size = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1)
                rate = least / size
                usual = mixed <= most[best] * size + chance[best]
                names = np.array(known.languages, object)[best]
            else:
                has_letter = np.zeros(len(texts), bool)
                names = score = rate = np.zeros(len(texts))
                usual = has_letter
            columns = [pa.array(np.where(has_letter, names, UNKNOWN), pa.string()), pa.array(np.where(has_letter, score, 0.0)), pa.array(np.where(has_letter, rate, 0.0)), pa.array(has_letter & usual)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit(0.0).alias("lang_bits"), F.lit(False).alias("lang_known")).schema
    return docs.mapInArrow(identify, schema)


def train_language_model(docs: DataFrame, lang: str = "lang", text: str = "text", id_col: str = "doc_id", docs_each: int = 80) -> LanguageModel:
    """Fit the model on at most ``docs_each`` labelled documents of each language.

    Every fifth one stays out of the automata and shows what new text in its language usually costs.
    """
    sample = labelled_sample(docs, docs, lang, text, id_col, docs_each)
    texts = sample.groupby("label")["text"].apply(list).to_dict()
    model = fit_language_model({k: [t for i, t in enumerate(v) if i % 5 != 4] for k, v in texts.items()})
    model.usual = usual_cost(model, {k: v[4::5] for k, v in texts.items()})
    return model
