"""Packing tokenised documents into sequences of fixed length with little padding.

Each partition keeps a fixed number of open windows. A document's full windows leave at once; what is
left of it goes where it leaves the least room. If it fits nowhere, the fullest window is emitted. The
windows still open at the end of all partitions are merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.byte_bpe import encode_words, encoder
from edupanel.llm.text_blocks import blocks, pretoken_offsets, text_bytes, words_between
from edupanel.session import materialize

OPEN_WINDOWS = 128
#: Windows that are merged in one task.
MERGED_TOGETHER = 4096


def _token_ids(texts: pa.Array, encoding, end_id: int) -> list[np.ndarray]:
    data, rows = text_bytes(texts)
    offsets = pretoken_offsets(data, rows)
    found = words_between(data, offsets).dictionary_encode()
    words = encode_words(encoding, found.dictionary.to_pylist()).take(found.indices)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
    limits = ends[np.searchsorted(offsets, rows)]
    ids = np.insert(words.flatten().to_numpy().astype("<u4"), limits[1:], end_id)
    return np.split(ids, (limits[1:] + np.arange(1, len(limits)))[:-1])


class _OpenWindows:
    """Sequences with room, in the order of how much of it they have."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.by_room: list[tuple[int, int]] = []
        self.pieces: dict[int, list[tuple]] = {}
        self.made = 0

    def place(self, piece: tuple, size: int) -> list[tuple]:
        """Put a piece where it leaves the least room; return the pieces of a sequence that is done by this."""
        if size == self.length:  # needs no window
            self.made += 1
            return [(*piece, self.made - 1, 0)]
        done: list[tuple] = []
        at = bisect_left(self.by_room, (size, -1))
        if at < len(self.by_room):
            room, window = self.by_room.pop(at)
        else:
            if len(self.by_room) == self.most:
                done = self.pieces.pop(self.by_room.pop(0)[1])  # the fullest
            room, window, self.made = self.length, self.made, self.made + 1
        self.pieces.setdefault(window, []).append((*piece, window, self.length - room))
        if room > size:
            insort(self.by_room, (room - size, window))
            return done
        return done + self.pieces.pop(window)


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, end_id: int = 1, text: str = "text", id_col: str = "doc_id", open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Cut tokenised documents into pieces and place them in sequences of at most ``length`` tokens.

    A document is the ids of its text and ``end_id``; a null text counts as empty. Returns a row for each
    piece: ``id``, ``start`` (tokens of the document before it), ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Pieces fill their sequences from 0 without
    gaps; padding belongs behind them. Rows that repeat an id are documents of their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    fields = f"id {rows.schema['id'].dataType.simpleString()}, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, windows = encoder(sent.value), _OpenWindows(length, open_windows)
        part, kind = TaskContext.get().partitionId() << 32, pa.null()
        for batch in blocks(batches, "text"):
            done, kind = [], batch["id"].type
            for owner, ids in zip(batch["id"].to_pylist(), _token_ids(batch["text"], encoding, end_id), strict=True):
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    done += windows.place((owner, start, piece.tobytes(), len(ids)), len(piece))
            yield _batch(done, kind, part, False)
        left = [piece for pieces in windows.pieces.values() for piece in pieces]
        if left:
            yield _batch(left, kind, part, True)

    # Written once, as both the finished sequences and the open ones are read from it.
    packed = materialize(rows.mapInArrow(pack, f"{fields}, open boolean"))
    left = packed.filter("open")
    groups = max(1, left.select("sequence_id").distinct().count() // MERGED_TOGETHER)

    def merge(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        """Put the pieces one behind the other and cut them where a sequence is full."""
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        total, made = 0, []
        for piece in group.select(["id", "start", "tokens", "doc_tokens"]).to_pylist():
            at = 0
            while at < len(piece["tokens"]):
                part = piece["tokens"][at : at + 4 * (length - total % length)]
                made.append((piece["id"], piece["start"] + at // 4, part, piece["doc_tokens"], total // length, total % length))
                at, total = at + len(part), total + len(part) // 4
        merged = _batch(made, group["id"].type, 1 << 62 | key[0].as_py() << 32, True)
        return pa.Table.from_batches([merged]).drop_columns("open")

    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("_group")).applyInArrow(merge, fields)
    return packed.filter("not open").drop("open").unionByName(merged)


def _batch(pieces: list[tuple], id_type: pa.DataType, first_sequence: int, still_open: bool) -> pa.RecordBatch:
    owners, starts, tokens, sizes, sequences, offsets = zip(*pieces, strict=True) if pieces else [()] * 6
    numbers = [pa.array(c, pa.int64()) for c in (starts, sizes, [first_sequence + s for s in sequences], offsets)]
    columns = [pa.array(owners, id_type), numbers[0], pa.array(tokens, pa.binary()), *numbers[1:], pa.array([still_open] * len(pieces), pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, names=["id", "start", "tokens", "doc_tokens", "sequence_id", "offset", "open"])
