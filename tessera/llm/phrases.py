"""Find benchmark passages in training texts with a positional inverted index.

Each task indexes its own documents: for every benchmark term, the sorted list
of word positions where it occurs. A phrase is answered from the shortest of
its terms' lists: each position, less the term's offset in the phrase, is a
possible start, which the lists of the other terms must confirm. The documents
are read once and never shuffled; the benchmark is sent out in blocks of
bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import find_words, text_slices

#: Words are runs of ASCII digits, ASCII letters and all other characters beyond ASCII.
_OTHER = np.ones(256, bool)
_OTHER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Phrases(NamedTuple):
    """Distinct phrases of a block of items, as numbers of terms; -1 fills short ones."""

    terms: np.ndarray
    phrase: np.ndarray
    length: np.ndarray
    of: np.ndarray
    item: np.ndarray
    names: list[str]


def _words(data, offsets):
    return find_words(_LOWER[data], offsets, _OTHER)


def _block(rows: list[tuple[str, str]], size: int) -> Phrases:
    """Every run of ``size`` words of each item; a shorter item is one phrase."""
    found, item = [], []
    for i, (_, text) in enumerate(rows):
        data = np.frombuffer((text or "").encode(), np.uint8)
        h = _words(data, np.array([0, len(data)])).hash
        for at in range(max(1, len(h) - size + 1) if len(h) else 0):
            found.append(np.pad(h[at:at + size], (0, max(0, size - len(h)))))
            item.append((i, min(size, len(h))))
    if not found:
        empty = np.empty(0, np.int64)
        return Phrases(np.empty(0, np.uint64), np.empty((0, size), np.int64), empty, empty, empty, [])
    item = np.array(item)
    held = np.arange(size) < item[:, 1:]
    table = np.array(found, np.uint64)
    terms = np.unique(table[held])
    numbers = np.where(held, np.searchsorted(terms, table), -1)
    phrase, of = np.unique(numbers, axis=0, return_inverse=True)
    return Phrases(terms, phrase, (phrase >= 0).sum(1), of.ravel(), item[:, 0], [r[0] for r in rows])


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + count[i] - 1`` of every i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def _search(term: np.ndarray, doc: np.ndarray, p: Phrases, slack: int):
    """(phrase, start) of exact matches, and of those whose terms stand up to ``slack`` words off."""
    held = np.flatnonzero(term >= 0)
    postings = held[np.argsort(term[held], kind="stable")]
    count = np.bincount(term[held], minlength=len(p.terms))
    first = np.cumsum(count) - count
    lists = np.where(p.phrase >= 0, count[p.phrase], np.iinfo(np.int64).max)
    order = np.argsort(lists, axis=1, kind="stable")
    which = np.flatnonzero(lists.min(axis=1) > 0)
    rare = order[which, 0]
    rare_term = p.phrase[which, rare]
    start = postings[_ranges(first[rare_term], count[rare_term])] - np.repeat(rare, count[rare_term])
    which = np.repeat(which, count[rare_term])
    last = start + p.length[which] - 1
    anchor = start + order[which, 0]
    inside = (start >= 0) & (last < len(term))
    inside[inside] = (doc[start[inside]] == doc[anchor[inside]]) & (doc[last[inside]] == doc[anchor[inside]])
    out = []
    for off in (0, slack):
        w, s, a = (which[inside], start[inside], anchor[inside]) if not off else (which, start, anchor)
        if off:
            enough = p.length[w] > 2 * off  # in a shorter phrase, nearly any order would match
            w, s, a = w[enough], s[enough], a[enough]
        for k in range(1, p.phrase.shape[1]):
            at = order[w, k]
            want = p.phrase[w, at]
            ok = want < 0
            for d in range(-off, off + 1):
                x = s + at + d
                y = np.clip(x, 0, len(term) - 1)
                ok |= (x == y) & (term[y] == want) & (doc[y] == doc[a])
            w, s, a = w[ok], s[ok], a[ok]
        out.append((w, s, a))
    return out


def _items_of(match, doc, p: Phrases):
    """Distinct (document, item) pairs of the phrases found."""
    order = np.argsort(p.of, kind="stable")
    count = np.bincount(p.of, minlength=len(p.phrase))
    first = np.cumsum(count) - count
    w, _, a = match
    pairs = np.stack([np.repeat(doc[a], count[w]), p.item[order[_ranges(first[w], count[w])]]], 1)
    return np.unique(pairs, axis=0)


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = "n_words bigint, items array<string>, near_items array<string>, hits array<struct<start:bigint,end:bigint>>"


def _scan(sent, text: str, slack: int):
    def run(batches):
        p: Phrases = sent.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            had = [batch.column(i).to_pylist() for i in range(batch.num_columns - 3, batch.num_columns)]
            counts, items, near, hits = [], *had
            for row, to, data, offsets in text_slices(column):
                w = _words(data, offsets)
                at = np.searchsorted(p.terms, w.hash)
                at[at == len(p.terms)] = 0
                term = np.where(p.terms[at] == w.hash, at, -1) if len(p.terms) else np.full(len(at), -1)
                n = np.diff(w.first)
                counts.append(n)
                if not (term >= 0).any():
                    continue
                doc = np.repeat(np.arange(to - row), n)
                exact, close = _search(term, doc, p, slack)
                cover = np.zeros(len(term) + 1, np.int64)
                np.add.at(cover, exact[1], 1)
                np.add.at(cover, exact[1] + p.length[exact[0]], -1)
                cover = np.cumsum(cover)[:-1] > 0
                for found, lists in ((exact, items), (close, near)):
                    for d, i in _items_of(found, doc, p).tolist():
                        lists[row + d] = [*(lists[row + d] or []), p.names[i]]
                for d in np.unique(doc[exact[1]]).tolist():
                    mine = cover[w.first[d]:w.first[d + 1]].copy()
                    for x in hits[row + d] or []:
                        mine[x["start"]:x["end"]] = True
                    hits[row + d] = _runs(mine)
            arrays = [batch.column(i) for i in range(batch.num_columns - 4)]
            arrays += [pa.array(np.concatenate(counts) if counts else [], pa.int64())]
            arrays += [pa.array([x or [] for x in lists], kind) for lists, kind in
                       ((items, pa.list_(pa.string())), (near, pa.list_(pa.string())), (hits, _SPANS))]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return run


def find_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", size: int = 10, slack: int = 2,
                  block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Letters A-Z count as a-z. A phrase is ``size`` consecutive words of an item;
    an item with fewer words is one phrase. Adds ``n_words``, ``items`` (ids, as
    text, of items with a phrase in the document), ``near_items`` (items with a
    phrase whose words all occur at most ``slack`` words from their place) and
    ``hits`` (word ranges that exact matches cover, end exclusive). These names
    replace equally named columns of ``docs``.

    Every row is judged by itself, so repeated rows get equal results. A null or
    empty text has no words. Items without words match nothing; items with equal
    text are all reported. The items are sent to the tasks in blocks of about
    ``block_chars`` characters; each block is one pass over the texts.
    """
    added = T._parse_datatype_string(_RESULT)
    out = docs.drop(*added.names)
    schema = T.StructType(out.schema.fields + added.fields)
    for f in added.fields:
        out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows, chars, used = [], 0, False
    context = docs.sparkSession.sparkContext
    listed = items.select(F.col(item_id).cast("string"), item_text).where(F.col(item_text).isNotNull())
    for r in listed.toLocalIterator():
        rows.append((r[0], r[1]))
        chars += len(r[1])
        if chars >= block_chars:
            out = out.mapInArrow(_scan(context.broadcast(_block(rows, size)), text, slack), schema)
            rows, chars, used = [], 0, True
    if rows or not used:
        out = out.mapInArrow(_scan(context.broadcast(_block(rows, size)), text, slack), schema)
    return out


def hit_count(hits) -> Column:
    """Number of words that the ranges cover."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
