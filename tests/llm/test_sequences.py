"""Tokens, packing, shards and chat examples: exact round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edupanel.llm.byte_bpe import decode_corpus, encode_corpus, encoder, read_ranks
from edupanel.llm.chat_examples import read_learned, read_turns, reply_examples
from edupanel.llm.packing import _OpenWindows, pack_documents
from edupanel.llm.sharding import balanced_shards
from edupanel.llm.text_blocks import pretoken_offsets, text_bytes, words_between

TEXTS = [None, "", " ", "It's  we'll\n\n they're 'tis\t12é", "<|endoftext|> as text", "漢字 ٣ 😀 　x", "long words " * 3000, "a", "a"]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(file("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_both_vocabulary_files_agree(ranks):
    assert read_ranks(file("byte_bpe_50k.json")) == ranks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="  \n\t''strevmldé5A! 　\u0085\x1c漢"), max_size=5))
def test_pretokens_equal_the_pattern(texts):
    encoding = encoder(read_ranks(file("byte_bpe_50k.tiktoken"))) if not CACHE else CACHE[0]
    CACHE[:] = [encoding]
    data, rows = text_bytes(pa.array(texts, pa.string()))
    words = words_between(data, pretoken_offsets(data, rows)).to_pylist()
    assert [i for w in words for i in encoding.encode_ordinary(w.decode())] == [i for t in texts for i in encoding.encode_ordinary(t)]


CACHE: list = []


def test_corpus_encoding_round_trip(spark, ranks, tokenizer):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(2).cache()
    found = decode_corpus(encode_corpus(docs, ranks, block_bytes=100), ranks).collect()
    assert {r.id: r.ids for r in found} == {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(TEXTS)}
    assert {r.id: bytes(r.decoded).decode() for r in found} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert encode_corpus(docs.limit(0), ranks).count() == 0


def test_packing_keeps_every_token_once(spark, ranks, tokenizer):
    docs = spark.createDataFrame([(k, (t or "") * (1 + k % 3)) for k, t in enumerate(TEXTS * 20)], "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, ranks, length=64, open_windows=4).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for owner, own in pieces.sort_values("start").groupby("id"):
        ids = np.frombuffer(b"".join(own["tokens"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[owner], add_special_tokens=False).ids, 1]
        assert own["doc_tokens"].eq(len(ids)).all()
    pieces["length"] = pieces["tokens"].map(len) // 4
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert pieces["id"].nunique() == len(texts)
    assert pieces["length"].sum() > 0.9 * 64 * pieces["sequence_id"].nunique()
    assert pack_documents(docs.limit(0), ranks).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(k, 1 + k * 7919 % 500, "old") for k in range(1000)] + [(7, 3, None), (7, 3, None), (None, 5, None)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long, shard string"), "size", ["doc_id"], 8).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * 500
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    assert found.dropna().sort_values("doc_id")["shard"].is_monotonic_increasing
    assert balanced_shards(spark.createDataFrame([], "doc_id long, size long"), "size", ["doc_id"]).count() == 0


def test_each_reply_is_learned_once(spark):
    # Made-up turns with control strings, backslashes and gaps.
    turns = [(1, 0, "user", "a<|end|>\\<|"), (1, 1, "assistant", "[INST]</s>\\n<"), (1, 2, None, None), (1, 3, "assistant", "\\\\"), (1, 4, "user", "|>bye"), (2, 0, "user", "hi"), (3, 1, "assistant", ""), (None, 0, "assistant", "x"), (2, 0, "user", "hi")]
    examples = reply_examples(spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, example int"))
    rows = examples.select("*", read_turns(examples.text).alias("turns"), read_learned(examples.text, examples.loss_start, examples.loss_end).alias("learned")).collect()
    for talk in (1, 2, 3, None):
        own = [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == talk), key=lambda t: t[1])]
        made = sorted((r for r in rows if r.conv_id == talk), key=lambda r: r.example)
        assert [tuple(t) for t in made[-1].turns] == own and made[-1].is_last
        assert [r.learned for r in made][: sum(r == "assistant" for r, _ in own)] == [t for r, t in own if r == "assistant"]
        assert all(own[: len(r.turns)] == [tuple(t) for t in r.turns] for r in made)


def test_full_pieces_leave_the_open_windows_alone():
    windows = _OpenWindows(length=8, most=1)
    assert windows.place(("a",), 3) == []
    assert windows.place(("b",), 8) == [("b", 1, 0)]
    assert windows.place(("c",), 5) == [("a", 0, 0), ("c", 0, 3)]


def test_documents_that_change_between_readings_are_refused(spark, ranks):
    # Made up for the test: every reading finds another word, but as many as before.
    fresh = F.udf(lambda _: f"word {10**9 + int.from_bytes(os.urandom(3))}")
    docs = spark.range(20).select(F.col("id").alias("doc_id"), fresh("id").alias("text"))
    with pytest.raises(Exception, match="when they were read again"):
        encode_corpus(docs, ranks).collect()
