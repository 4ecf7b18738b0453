"""Byte-level BPE over a corpus that encodes every distinct word once.

Documents are cut into pre-tokens ("words"). Each block of documents keeps the positions of its words
and sends its distinct words to the buckets of a hash, so that equal words of all blocks meet in one
task, are encoded there once, and their ids return to the blocks. Decoding looks ids up in the table of
token bytes. Words and positions travel packed and compressed, since there are billions of them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import xor
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.text_blocks import blocks, pretoken_offsets, text_bytes, words_between

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file, or of a byte-level BPE in a ``tokenizers`` JSON file, with their ids."""
    with open(path, encoding="utf-8") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(str.split, file)}
        content = json.load(file)
    special = {t["id"] for t in content.get("added_tokens", ())}
    # Printable characters stand for their own byte, the characters from 256 on for the other bytes.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    return {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if rank not in special}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_words(encoding: tiktoken.Encoding, words: Iterable[bytes]) -> pa.ListArray:
    """The ids of each pre-token."""
    ids = [encoding.encode_ordinary(w.decode()) for w in words]
    return pa.array(ids, pa.list_(pa.int32()))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed byte by byte of their size."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _split_block(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, pa.Array]]]:
    """Words of each row, the position of each word among the distinct ones, and these by bucket."""
    data, rows = text_bytes(batch["text"])
    offsets = pretoken_offsets(data, rows)
    found = words_between(data, offsets).dictionary_encode()
    counts = np.diff(np.searchsorted(offsets, rows))
    bucket = pa.array(np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in found.dictionary.to_pylist()), np.int32, len(found.dictionary)))
    order = pc.sort_indices(pa.table({"bucket": bucket, "word": found.dictionary}), [("bucket", "ascending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    words, bucket = found.dictionary.take(pa.array(order)), bucket.to_numpy()[order]
    limits = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
    return counts, place[found.indices.to_numpy()], [(int(bucket[a]), words.slice(a, b - a)) for a, b in zip(limits, limits[1:], strict=False)]


def encode_corpus(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", id_col: str = "doc_id", block_bytes: int = 8 << 20) -> DataFrame:
    """``id`` and ``ids``, the token ids of the whole text, for each document; null texts have none.

    Special tokens aren't recognised: their names are ordinary text. Rows stay apart even if they
    repeat an id. Other columns are left out.

    The documents are read twice, once for their words and once for the positions, rather than stored
    in between. Both readings must give the same rows in the same batches, as files do; write the result of
    a shuffle first. If they differ, the job fails.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    fields = f"block long, bucket int, words_crc long, lengths binary, data binary, owners array<{id_type}>"

    def split(batches: Iterator[pa.RecordBatch], positions: bool) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(blocks(batches, "text", block_bytes)):
            counts, places, by_bucket = _split_block(batch, buckets)
            joined = [b"".join(words.to_pylist()) for _, words in by_bucket]
            if positions:
                made, owned = [(-1, reduce(xor, map(crc32, joined), 0), _pack(counts), _pack(places))], len(batch)
            else:
                made, owned = [(bucket, crc32(text), _pack(pc.binary_length(words).to_numpy()), zstandard.compress(text, 3)) for (bucket, words), text in zip(by_bucket, joined, strict=True)], 0
            if not made:
                continue
            owners = pa.ListArray.from_arrays([0] + [owned] * len(made), batch["id"])
            columns = [pa.array([part + k] * len(made)), *(pa.array(c, t) for c, t in zip(zip(*made, strict=True), (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)), owners]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "words_crc", "lengths", "data", "owners"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = encoder(sent.value), {}
        for batch in batches:
            lengths, data = [], []
            for sizes, joined in zip(batch["lengths"].to_pylist(), batch["data"].to_pylist(), strict=True):
                ends = np.concatenate([[0], np.cumsum(_unpack(sizes))])
                words = words_between(np.frombuffer(zstandard.decompress(joined), np.uint8), ends).to_pylist()
                new = [w for w in words if w not in known]
                known.update(zip(new, encode_words(encoding, new).to_pylist(), strict=True))
                ids = pa.array([known[w] for w in words], pa.list_(pa.int32()))
                lengths.append(_pack(pc.list_value_length(ids).to_numpy()))
                data.append(_pack(ids.flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["bucket"], batch["words_crc"], pa.array(lengths, pa.binary()), pa.array(data, pa.binary()), batch["owners"]], names=batch.schema.names)

    def reassemble(block: pa.Table) -> pa.Table:
        block = block.sort_by("bucket")
        lengths, data = block["lengths"].to_pylist(), block["data"].to_pylist()
        counts, places = _unpack(lengths[0]), _unpack(data[0])
        sizes = np.concatenate([np.zeros(1, np.int64), *map(_unpack, lengths[1:])])
        # The checksum of the words at the positions must be that of the encoded words.
        if block["bucket"][0].as_py() >= 0 or reduce(xor, block["words_crc"].to_pylist()) or len(sizes) != places.max(initial=-1) + 2:
            raise ValueError("the documents came in other batches when they were read again")
        flat = np.concatenate([np.zeros(0, np.int64), *map(_unpack, data[1:])]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat)).take(pa.array(places))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
        ids = pa.ListArray.from_arrays(pa.array(ends[np.concatenate([[0], np.cumsum(counts)])], pa.int32()), words.flatten())
        return pa.table({"id": block["owners"].combine_chunks().flatten(), "ids": ids})

    words = rows.mapInArrow(lambda batches: split(batches, False), fields)
    positions = rows.mapInArrow(lambda batches: split(batches, True), fields)
    encoded = words.repartition(buckets, "bucket").mapInArrow(encode, fields)
    return positions.unionByName(encoded).groupBy("block").applyInArrow(reassemble, f"id {id_type}, ids array<int>")


def decode_corpus(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; they replace a column of this name.

    Null ids give null. An id that the vocabulary lacks is an error.
    """
    rows = rows.drop(decoded)
    sent = rows.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes: list[bytes | None] = [None] * (max(sent.value.values()) + 1)
        for token, rank in sent.value.items():
            token_bytes[rank] = token
        table = pa.array(token_bytes, pa.large_binary())
        for batch in blocks(batches, ids, 1 << 20):
            tokens = table.take(batch[ids].flatten())
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            lengths = pc.fill_null(pc.list_value_length(batch[ids]), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(), dtype=np.int64)])
            data = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)
            joined = words_between(data, ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])])
            joined = pc.if_else(batch[ids].is_null(), None, joined)
            yield pa.RecordBatch.from_arrays([*batch.columns, joined.cast(pa.binary())], names=[*batch.schema.names, decoded])

    return rows.mapInArrow(decode, rows.select("*", F.lit(b"").alias(decoded)).schema)
