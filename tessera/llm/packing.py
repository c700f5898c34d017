"""Pack documents into training sequences of several permitted lengths.

Best fit, longest documents first: a document goes to the open sequence that it
fills best. If none has room, a new one opens, of the length with the least
cost for each token it can be expected to hold. At the end every sequence is
cut down to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import _encoder
from tessera.llm.words import text_slices


def cost(length: int) -> float:
    """Relative cost of training on one sequence: its tokens, a share for attention between them, and a fixed part."""
    return 64 + length + length * length / 65536


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """(sequence, offset) of each piece and the length of each sequence; no piece may exceed the largest capacity."""
    sizes = sorted(capacities)
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: dict[int, list[int]] = {}
    open_rooms: list[int] = []  # the distinct amounts of room left, ascending
    used: list[int] = []
    left, full = int(lengths.sum()), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(open_rooms, n)
        if at < len(open_rooms):
            free = open_rooms[at]
            b = heapq.heappop(room[free])
            if not room[free]:
                del room[free], open_rooms[at]
        else:
            free = min((cost(c) / min(c, max(1, left)), c) for c in sizes if c >= n)[1]
            b = len(used)
            used.append(0)
        place[i], offset[i] = b, used[b]
        used[b] += n
        left -= n
        if free > n:
            if free - n not in room:
                room[free - n] = []
                insort(open_rooms, free - n)
            heapq.heappush(room[free - n], b)
    return place, offset, [next(c for c in sizes if c >= u) for u in used]


_PIECES = "row bigint, doc_id bigint, piece_start bigint, ids binary"
_SEQUENCES = ("sequence bigint, sequence_length bigint, ids binary, "
              "pieces array<struct<row:bigint,doc_id:bigint,piece_start:bigint,offset:bigint,length:bigint>>")


def _encode(sent, end_id: int, most: int):
    """(row, doc_id, text) to the pieces of each text's ids, none longer than ``most``."""
    def run(batches):
        encoder = _encoder(sent.value)
        for batch in batches:
            for row, to, data, offsets in text_slices(batch.column(2)):
                ids, count = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(count), end_id).astype("<u4")
                count = count + 1
                n = -(-count // most)
                of = np.repeat(np.arange(to - row), n)
                start = (np.arange(len(of)) - (np.cumsum(n) - n)[of]) * most
                length = np.minimum(count[of] - start, most)
                raw, ends = pa.py_buffer(ids.tobytes()), np.append(0, np.cumsum(length)) * 4
                cells = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(ends.astype(np.int64)), raw]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(row, to - row).take(pa.array(of)) for i in (0, 1)] + [pa.array(start), cells],
                                                 ["row", "doc_id", "piece_start", "ids"])

    return run


def _pack(capacities: tuple[int, ...]):
    def run(table: pa.Table) -> pa.Table:
        ids = table["ids"].combine_chunks()
        length = pa.compute.binary_length(ids).to_numpy().astype(np.int64) // 4
        place, offset, sizes = best_fit(length, capacities)
        order = np.lexsort((offset, place))
        piece = np.append(0, np.cumsum(np.bincount(place)))  # the first piece of each sequence
        ends = np.append(0, np.cumsum(length[order]))[piece] * 4
        joined = b"".join(ids.take(pa.array(order)).to_pylist())
        pieces = [table[c].combine_chunks().take(pa.array(order)) for c in ("row", "doc_id", "piece_start")] + [pa.array(offset[order]), pa.array(length[order])]
        rows = pa.StructArray.from_arrays(pieces, ["row", "doc_id", "piece_start", "offset", "length"])
        return pa.table({"sequence": pa.array((table["part"][0].as_py() << 32) + np.arange(len(sizes))), "sequence_length": pa.array(np.array(sizes, np.int64)),
                         "ids": pa.array([joined[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                         "pieces": pa.ListArray.from_arrays(pa.array(piece, pa.int32()), rows)})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, text: str = "text", doc_id: str = "doc_id", end_id: int = 2,
                   capacities: tuple[int, ...] = (1024, 2048, 4096, 8192), part_bytes: int = 1 << 24) -> DataFrame:
    """Training sequences with their token ids and the documents they come from.

    Returns ``sequence``, ``sequence_length`` (the permitted length that it is padded
    to), ``ids`` (little-endian unsigned 32-bit integers) and ``pieces``: for
    each document part its row number, ``doc_id``, ``piece_start`` in the document's
    tokens, ``offset`` in the sequence and ``length``. Each document ends with
    ``end_id``, so empty and null texts take one token. One longer than the largest
    capacity fills sequences of its own; what remains is packed. Pieces are
    dealt at random into parts of about ``part_bytes`` of text that are packed
    separately, so no task grows with the corpus and at most a few sequences of a
    part stay unfilled. Repeated rows are all placed, and told apart by their row number.
    """
    with open(tokenizer, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)).first()[0] or 0
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    pieces = rows.mapInArrow(_encode(sent, end_id, max(capacities)), _PIECES)
    part = F.pmod(F.xxhash64("row", "piece_start"), F.lit(size // part_bytes + 1))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(_pack(capacities), _SEQUENCES)
