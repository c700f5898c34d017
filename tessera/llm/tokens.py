"""Token ids of whole corpora: encoding with a tokenizer file, and a compact table of ids.

A token table is a folder of Parquet files with one row for each document, in
ascending order of document id. Its ids are Simple-8b words in blocks of
``BLOCK`` ids; ``blocks`` has the first word of each. Spark's own writer
commits the files, so a lost executor leaves no partial output and any file
system that Spark knows will do.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import simple8b
from tessera.llm.words import SPACES, hashes_of, text_slices
from tessera.session import stored

BLOCK = 1024
_TABLE = "doc_id bigint, shard int, offset bigint, n_tokens bigint, blocks binary, words binary"
#: ASCII letters, digits and marks. The apostrophe is left out, since some tokens hold one before letters.
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = 3
_KIND[0x30:0x3A] = 2
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[0x27] = 0
#: UTF-8 of the white space characters beyond ASCII.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_LEADS = np.zeros(256, bool)
_LEADS[[s[0] for s in _WIDE_SPACES]] = True


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: places at which a byte-level tokenizer always begins a token.

    These are the starts of white space, the end of a lone line break or tab, and
    changes between ASCII letters, digits and marks.
    """
    space = SPACES[data]
    lead = np.flatnonzero(_LEADS[data])
    if len(lead):
        after = np.pad(data, (0, 2))
        code = (after[lead].astype(np.int64) << 16) | (after[lead + 1].astype(np.int64) << 8) | after[lead + 2]
        for n in (2, 3):
            known = [int.from_bytes(s, "big") for s in _WIDE_SPACES if len(s) == n]
            at = lead[np.isin(code >> (8 * (3 - n)), known)]
            for i in range(n):
                space[at + i] = True
    kind = _KIND[data]
    begin = np.ones(len(data), bool)
    alone = space & (data != 0x20)
    alone[1:] &= ~space[:-1]
    begin[1:] = (space[1:] & ~space[:-1]) | (alone[:-1] & ~space[1:]) | (
        (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begin)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once.

    Pieces are told apart by a 64-bit hash. At most about ``most`` are
    remembered; then it begins anew. A text that holds one of the tokenizer's
    added tokens, such as an end mark, goes to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self):
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for i in range(0, len(texts), 10_000):
            out += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts[i:i + 10_000], add_special_tokens=False)]
        return out

    def _learn(self, keys: np.ndarray, texts: list[str]):
        got = self._encode(texts)
        slots = np.concatenate([self.slots, len(self.ends) - 1 + np.arange(len(got))])
        self.ids = np.concatenate([self.ids, *got])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in got], dtype=np.int64)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.slots = keys[order], slots[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text) for UTF-8 texts that ``offsets`` delimits in ``data``."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.keys) > self.most:
            self._forget()
        start = _pieces(data, offsets)
        end = np.append(start[1:], len(data))
        key, at, which = np.unique(hashes_of(data, start, end), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, key), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[place] != key) if len(self.keys) else np.arange(len(key))
        if len(new):
            raw = data.tobytes()
            self._learn(key[new], [raw[a:b].decode() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist())])
            place = np.searchsorted(self.keys, key)
        slot = self.slots[place][which]
        n = self.ends[slot + 1] - self.ends[slot]
        upto = np.cumsum(n)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[slot + 1] - upto, n)]
        count = np.diff(np.append(0, upto)[np.searchsorted(start, offsets)])
        return self._with_added(data, offsets, ids, count)

    def _with_added(self, data, offsets, ids, count):
        raw = data.tobytes()
        if not any(a in raw for a in self.added):
            return ids, count
        parts = np.split(ids, np.cumsum(count)[:-1])
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if any(x in raw[a:b] for x in self.added):
                parts[i] = self._encode([raw[a:b].decode()])[0]
        return np.concatenate(parts), np.array([len(x) for x in parts])


@lru_cache(1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which goes on to know its pieces from task to task."""
    return PieceEncoder(tokenizer_json)


def _pack(sent, end_id: int | None):
    """Sorted documents to rows of a token table."""
    def run(batches):
        encoder, offset = _encoder(sent.value), 0
        for batch in batches:
            for row, to, data, offsets in text_slices(batch.column(2)):
                ids, count = encoder.encode(data, offsets)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(count), end_id)
                    count = count + 1
                ends = np.cumsum(count)
                n_blocks = -(-count // BLOCK)
                of = np.repeat(np.arange(to - row), n_blocks)
                first_block = np.cumsum(n_blocks) - n_blocks
                begin = (ends - count)[of] + (np.arange(len(of)) - first_block[of]) * BLOCK
                words, first, _ = simple8b.encode(ids, np.append(begin, len(ids)))
                edge = np.append(first_block, len(of))
                cells = {"blocks": [], "words": []}
                for a, b in zip(edge[:-1], edge[1:]):
                    cells["blocks"].append((first[a:b] - first[a]).astype(np.uint32).tobytes())
                    cells["words"].append(words[first[a]:first[b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row), batch.column(1).slice(row, to - row), pa.array(offset + ends - count), pa.array(count),
                     *(pa.array(v, pa.binary()) for v in (cells["blocks"], cells["words"]))], [c.split()[0] for c in _TABLE.split(", ")])
                offset += int(ends[-1])

    return run


def write_token_table(docs: DataFrame, tokenizer: str, *, text: str = "text", doc_id: str = "doc_id",
                      end_id: int | None = 2) -> DataFrame:
    """Encode every text and store its ids as a token table; returns the stored rows.

    ``tokenizer`` is the path of a tokenizers file with a byte-level
    pre-tokenizer, read where this is called. ``end_id`` is appended to each
    document. A null text is an empty one. Documents stand in ascending order of
    ``doc_id``, nulls first; rows with equal ids are ordered by a hash of the
    text, and repeated rows are all kept.
    """
    with open(tokenizer, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    keyed = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    rows = (keyed.repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")
            .select("doc_id", F.spark_partition_id().alias("shard"), "text"))
    return stored(rows.mapInArrow(_pack(sent, end_id), _TABLE), "tokens")


def _unpack(batches):
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            part = batch.slice(row, 500)
            words = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint64)
            ids = simple8b.decode(words).astype("<u4")
            edge = np.append(0, np.cumsum(part.column(2).to_numpy()))
            cells = [ids[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(cells, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_table(table: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token table; ids are little-endian unsigned 32-bit integers.

    ``start`` is the number of ids in all documents before this one.
    """
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("before"))  # one row for each partition written
    return (table.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "words")
            .mapInArrow(_unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
