"""Token ids of one tokenizer matched with those of another over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at one offset,
the two are linked, and the tokens since the last such offset form a group. How
often a pair of ids is linked in the corpus tells which ids stand for each other.

The corpus is read twice. First each task counts its links. The distinct pairs
are numbered by a minimal perfect hash, and one vector of counts for each task,
indexed by that number, is summed in a tree. Then the texts are aligned again
and their links looked up. In a link one token's bytes end the other's, so there
are never more distinct pairs than bytes in the two vocabularies (about half a
million); they fit into each process, however large the corpus is.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.perfect_hash import PerfectHash
from tessera.llm.tokens import _pieces
from tessera.llm.words import hashes_of, text_slices
from tessera.session import stored

_SHIFT = np.int64(1 << 32)  # a pair is a's id * _SHIFT + b's id
_RESULT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Aligns texts cell by cell, each distinct cell once.

    A cell is a stretch of text at whose ends both tokenizers always end a token,
    mostly a word or a mark. Cells are told apart by a 64-bit hash; at most about
    ``most`` are remembered.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.most = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model), most
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = _byte_letters()
        size = self.a.get_vocab_size(with_added_tokens=True)
        names = [self.a.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(map(letters.__getitem__, x)) if all(c in letters for c in x) else x.encode() for x in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.beside = np.zeros((256, 256), bool)
        for p in self.b_bytes:
            self.beside[list(p[:-1]), list(p[1:])] = True
        if self.beside[0x0A].any() or self.beside[:, 0x0A].any():
            raise ValueError("the piece model must keep line breaks apart")
        self.b_size = [len(x) for x in self.b_bytes]
        self.a_len, self.b_len = np.array([len(x) for x in self.a_bytes]), np.array(self.b_size)
        self.names = [f"{i}{mark}" for i in range(max(size, len(pieces))) for mark in ",|;"]
        self._forget()

    def _forget(self):
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.pairs, self.ends, self.sizes = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty((0, 3), np.int64)
        self.groups: list[str] = []

    def _cells(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where a token of the first kind always begins, and no piece of the second holds the bytes on both sides."""
        begin = _pieces(data, offsets)
        return begin[~self.beside[data[begin - 1], data[begin]] | np.isin(begin, offsets)]

    def _encode(self, cells: list[bytes]) -> tuple[list, list]:
        texts = [c.decode() for c in cells]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The piece model puts a space before each text; a line break keeps it off the cell.
        return a, [ids[2:] for ids in self.b.encode([f"\n{t}" for t in texts], num_threads=1)]

    def _learn(self, keys: np.ndarray, cells: list[bytes]):
        a, b = self._encode(cells)
        joined = lambda names, ids: b"".join(map(names.__getitem__, ids))
        good = np.array([sum(map(self.b_size.__getitem__, y)) == len(c) for y, c in zip(b, cells)])
        if not good.all() or not joined(self.a_bytes, chain.from_iterable(a)) == b"".join(cells) == joined(self.b_bytes, chain.from_iterable(b)):
            good = np.array([joined(self.a_bytes, x) == c == joined(self.b_bytes, y) for x, y, c in zip(a, b, cells)])
            a, b = ([x if g else [] for x, g in zip(y, good)] for y in (a, b))
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = np.fromiter(chain.from_iterable(a), np.int64, n_a.sum()), np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        end_a, end_b = np.cumsum(self.a_len[a]), np.cumsum(self.b_len[b])
        both, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        upto = np.searchsorted(at_a, np.cumsum(n_a))  # links of all cells up to each
        # Write each group's tokens of the first kind, then those of the second.
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        mark = np.concatenate([np.isin(end_a, both).astype(np.int64), 2 * np.isin(end_b, both).astype(np.int64)])
        said = list(map(self.names.__getitem__, (3 * np.concatenate([a, b]) + mark)[order].tolist()))
        edge = [0, *np.cumsum(n_a + n_b).tolist()]
        self.groups += ["".join(said[x:y]) for x, y in zip(edge[:-1], edge[1:])]
        self.pairs = np.concatenate([self.pairs, a[at_a] * _SHIFT + b[at_b]])
        slots = np.concatenate([self.slots, len(self.ends) - 1 + np.arange(len(cells))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + upto])
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, ~good], 1)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.slots = keys[order], slots[order]

    def cells(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(distinct cells, which of them each cell is, number of cells before each text and in all)."""
        if len(self.keys) > self.most:
            self._forget()
        start = self._cells(data, offsets)
        end = np.append(start[1:], len(data))
        key, at, which = np.unique(hashes_of(data, start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(key, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(key[new], [raw[x:y] for x, y in zip(start[at[new]].tolist(), end[at[new]].tolist())])
        return self.slots[np.searchsorted(self.keys, key)], which, np.searchsorted(start, offsets)

    def links(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the pairs linked in these cells, in order; their number in each)."""
        n = self.ends[slots + 1] - self.ends[slots]
        upto = np.cumsum(n)
        return self.pairs[np.arange(n.sum()) + np.repeat(self.ends[slots + 1] - upto, n)], n


@lru_cache(1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, which goes on to know its cells from task to task."""
    return Aligner(byte_tokenizer, piece_model)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    upto = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)])
    return upto[edges[1:]] - upto[edges[:-1]]


def _count_links(models):
    """Texts to (pair, number of its links); a pair comes once for about each 16 MB of text."""
    def run(batches):
        aligner, pairs, counts, size = _aligner(*models.value), [], [], 0

        def summed():
            pair, which = np.unique(np.concatenate(pairs), return_inverse=True)
            n = np.bincount(which, np.concatenate(counts), len(pair)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                if not len(data):
                    continue
                slots, which, edge = aligner.cells(data, offsets)
                bad = _sums(aligner.sizes[slots[which], 2], edge) > 0
                times = np.bincount(which[~np.repeat(bad, np.diff(edge))], minlength=len(slots))
                pair, n = aligner.links(slots)
                pairs.append(pair)
                counts.append(np.repeat(times, n))
                size += len(data)
                if size > 1 << 24:
                    yield summed()
                    pairs, counts, size = [], [], 0
        if pairs:
            yield summed()

    return run


def _as_vector(known):
    """(pair, n) rows to one dense vector of counts for each task."""
    def run(batches):
        table = known.value
        total = np.zeros(len(table.keys), np.int64)
        for batch in batches:
            np.add.at(total, table.find(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    return run


def link_counts(docs: DataFrame, models) -> tuple[PerfectHash, np.ndarray]:
    """A perfect hash of all pairs (id of a << 32 | id of b) linked in ``docs`` (text), and how often each is."""
    counted = stored(docs.select("text").mapInArrow(_count_links(models), "pair bigint, n bigint").where("n > 0"), "links")
    pairs = counted.select("pair").distinct().toArrow().column(0).to_numpy()  # bounded by the vocabularies
    table = PerfectHash(np.sort(pairs))
    if not len(pairs):
        return table, np.empty(0, np.int64)
    spark = docs.sparkSession
    vectors = counted.mapInArrow(_as_vector(spark.sparkContext.broadcast(table)), "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.int64))
    depth = max(2, math.ceil(math.log(vectors.getNumPartitions(), 8)))  # so that few vectors meet in one place
    return table, vectors.treeReduce(np.add, depth)


def _align(models, known):
    def run(batches):
        aligner, (table, count, best) = _aligner(*models.value), known.value
        for batch in batches:
            for row, to, data, offsets in text_slices(batch.column(1)):
                numbers, groups = np.zeros((to - row, 6), np.int64), [""] * (to - row)
                if len(data):
                    slots, which, edge = aligner.cells(data, offsets)
                    pair, n = aligner.links(slots)
                    place = table.find(pair)  # a pair of texts without tokens may be unknown; they are left out below
                    score = np.where(place >= 0, np.stack([best[place], count[place]]), 0).T if len(count) else np.zeros((len(pair), 2), np.int64)
                    cell = np.concatenate([aligner.sizes[slots], n[:, None], _sums(score, np.append(0, np.cumsum(n)))], 1)
                    n_a, n_b, bad, links, n_best, total = _sums(cell[which], edge).T
                    numbers = np.stack([n_a, n_b, links, links, n_best, total], 1) * (bad == 0)[:, None]
                    said, of = [aligner.groups[i] for i in slots.tolist()], which.tolist()
                    groups = ["" if b else "".join(map(said.__getitem__, of[x:y]))[:-1] for x, y, b in zip(edge[:-1], edge[1:], bad)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), *map(pa.array, numbers.T), pa.array(groups, pa.string())],
                                                 ["doc_id", *(c.split()[0] for c in _RESULT.split(", "))])

    return run


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Align both tokenizers' ids over each text, and weigh every link by its count in the corpus.

    ``byte_tokenizer`` is a tokenizers file with a byte-level vocabulary (a),
    ``piece_model`` a sentencepiece model (b). Both see the text after one space.
    Returns a row for each row of ``docs``: doc_id, n_a and n_b tokens, n_groups,
    n_links, n_best (links whose pair is the commonest of their b id, ties
    included), count_sum (the links' counts added up) and groups, written
    ``a1,a2|b1;a3|b2``. A null or empty text, or one that the tokenizers do not
    give back byte for byte, has zeros and no groups. Repeated rows are all kept
    and counted; other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.when(F.col(text) != "", F.concat(F.lit(" "), text)).alias("text"))
    table, count = link_counts(texts, models)
    b_id = (table.keys % np.uint64(_SHIFT)).astype(np.int64)
    highest = np.zeros(int(b_id.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b_id, count)
    known = spark.sparkContext.broadcast((table, count, (count == highest[b_id]).astype(np.int64)))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_align(models, known), f"doc_id {id_type}, {_RESULT}")
