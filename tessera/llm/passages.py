"""Cut passages that already occur earlier in a corpus, by an index of every window of words.

The index cuts a text into blocks at places its own words choose: each window of
``size`` words belongs to the smallest hash among its runs of five words, so
equal windows always meet in the same block of the index, wherever they stand.
Every window is looked up by itself, and neighbours that stand earlier join into
one stretch. A passage stitched together from several sources is therefore found
whole, and where a passage has many earlier copies, none of them has to be chosen.

The index is dealt out by block hash. A task sends each distinct block once, so
a passage that a large share of all documents carries costs one entry per task,
not one per document. The blocks at its edges differ from document to document
under one hash: such crowded blocks are counted first, and their windows are
dealt out one by one, each by its own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.words import find_words, mix, text_slices, window_hashes

_RUN = 5
_NO_ID = np.iinfo(np.int64).min
_ENTRY = "bucket int, ids binary, marks binary, doc binary, start binary, length binary, windows binary"
_FOUND = "id bigint, mark bigint, start binary, length binary"


def _blocks(word: np.ndarray, doc_first: np.ndarray, size: int):
    """Blocks of consecutive windows with the same smallest run: (document, first window, windows, hash).

    Also gives a hash of each window, by its first word.
    """
    count = np.diff(doc_first)
    doc = np.repeat(np.arange(len(count)), count)
    left = np.repeat(doc_first[1:], count) - np.arange(len(word))
    n = len(word) - size + 1
    if n <= 0 or not (left[:n] >= size).any():
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs = window_hashes(word, min(_RUN, size))
    low, at = runs[:n].copy(), np.zeros(n, np.int16)
    for i in range(1, size - min(_RUN, size) + 1):
        less = runs[i:n + i] < low
        low[less] = runs[i:n + i][less]
        at[less] = i
    whole = np.flatnonzero(left[:n] >= size)
    place = whole + at[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(whole) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(whole)))
    begin = whole[first]
    return doc[begin], begin, length, low[begin], window_hashes(word, size)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + count[i] - 1`` of every i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def _found_earlier(key: np.ndarray, ids: np.ndarray, marks: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Numbers of the rows whose key also stands at an earlier place: smaller id, mark or start."""
    rows = np.argsort(key)
    k = key[rows]
    same = np.concatenate([[False], k[1:] == k[:-1], [False]])
    rows = rows[same[1:] | same[:-1]]
    rows = rows[np.lexsort((start[rows], marks[rows], ids[rows], key[rows]))]
    k = key[rows]
    begin = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])) if len(k) else np.empty(0, np.int64)
    source = np.repeat(rows[begin], np.diff(np.append(begin, len(k))))
    return rows[(ids[rows] != ids[source]) | (marks[rows] != marks[source]) | (start[rows] != start[source])]


def _row(bucket, ids, marks, doc, start, length, window) -> dict:
    """An index entry: columns of numbers as bytes, documents numbered within the row."""
    used, number = np.unique(doc, return_inverse=True)
    return {"bucket": int(bucket), "ids": ids[used].tobytes(), "marks": marks[used].tobytes(),
            "doc": number.astype(np.uint32).tobytes(), "start": start.astype(np.uint32).tobytes(),
            "length": length.astype(np.uint8).tobytes(), "windows": window.tobytes()}


def _count_blocks(size: int):
    """Texts to the block hashes that make up more than a 10,000th of a stretch of text, and how often they occur.

    What is left out is little beside a bucket of the index. Hashes that occur once are left out too.
    """
    def run(batches):
        for batch in batches:
            for *_, data, offsets in text_slices(batch.column(0), 1 << 23):
                w = find_words(data, offsets)
                all_blocks = _blocks(w.hash, w.first, size)[3]
                block, count = np.unique(all_blocks, return_counts=True)
                often = count > max(1, len(all_blocks) // 10_000)
                yield pa.RecordBatch.from_arrays([pa.array(block[often].view(np.int64)), pa.array(count[often].astype(np.int64))], ["block", "n"])

    return run


def _crowded_blocks(texts: DataFrame, size: int, crowd: int) -> np.ndarray:
    """Hashes of the blocks that occur ``crowd`` times or more."""
    counts = texts.mapInArrow(_count_blocks(size), "block bigint, n bigint").groupBy("block").agg(F.sum("n").alias("n"))
    return np.array([r.block for r in counts.where(F.col("n") >= crowd).select("block").collect()], np.int64).view(np.uint64)


def _send(size: int, buckets: int, schema: pa.Schema, crowded):
    """Texts to index entries: a row for each stretch of text and bucket.

    ``crowded`` is a broadcast array of block hashes whose windows are blocks of their own.
    """
    def run(batches):
        for batch in batches:
            all_ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            all_marks = batch.column(1).to_numpy(zero_copy_only=False)
            for row, to, data, offsets in text_slices(batch.column(2), 1 << 23):
                ids, marks = all_ids[row:to], all_marks[row:to]
                w = find_words(data, offsets)
                doc, begin, length, block, window = _blocks(w.hash, w.first, size)
                if not len(doc):
                    continue
                split = np.isin(block, crowded.value)
                if split.any():
                    single = _spread(begin[split], length[split])
                    doc = np.concatenate([doc[~split], np.repeat(doc[split], length[split])])
                    begin, block = np.concatenate([begin[~split], single]), np.concatenate([block[~split], window[single]])
                    length = np.concatenate([length[~split], np.ones(len(single), np.int64)])
                start = begin - w.first[doc]
                # A block is shorter than a window, so its first and last window hold all its words.
                whole = mix(window[begin] + mix(window[begin + length - 1] + length.astype(np.uint64)))
                again = _found_earlier(whole, ids[doc], marks[doc], start)
                rest = np.ones(len(doc), bool)
                rest[again] = False
                bucket = np.where(rest, (mix(block) % np.uint64(buckets)).astype(np.int64), buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 2))
                out = []
                for b in np.flatnonzero(np.diff(edges)):
                    x = order[edges[b]:edges[b + 1]]
                    known = b == buckets  # found within this stretch: only passed on
                    out.append(_row(abs(int(marks[0])) % buckets if known else b, ids, marks, doc[x], start[x], length[x],
                                    window[:0] if known else window[_spread(begin[x], length[x])]))
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def _runs_by_document(ids, marks, start, length):
    """One row for each document: where windows begin that stand earlier too, as runs."""
    order = np.lexsort((start, marks, ids))
    ids, marks, start, length = ids[order], marks[order], start[order], length[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(marks) != 0)])) if len(ids) else []
    ends = [*new[1:], len(ids)]
    start, length = start.astype(np.uint32), length.astype(np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[new], pa.int64()), pa.array(marks[new], pa.int64()),
        pa.array([start[a:b].tobytes() for a, b in zip(new, ends)], pa.binary()),
        pa.array([length[a:b].tobytes() for a, b in zip(new, ends)], pa.binary())], ["id", "mark", "start", "length"])


def _look_up(batches):
    """Index entries of whole buckets to the windows that occur at an earlier place."""
    buckets: dict[int, list[dict]] = {}
    for batch in batches:
        for r in batch.to_pylist():
            buckets.setdefault(r["bucket"], []).append(r)
    while buckets:
        parts: dict[str, list] = {k: [] for k in ("ids", "marks", "start", "length", "windows")}
        for r in buckets.popitem()[1]:
            doc = np.frombuffer(r["doc"], np.uint32)
            ids, marks = np.frombuffer(r["ids"], np.int64)[doc], np.frombuffer(r["marks"], np.int64)[doc]
            start, length = np.frombuffer(r["start"], np.uint32), np.frombuffer(r["length"], np.uint8)
            if not r["windows"]:
                yield _runs_by_document(ids, marks, start, length)
                continue
            for k, v in (("ids", ids), ("marks", marks), ("start", start), ("length", length),
                         ("windows", np.frombuffer(r["windows"], np.uint64))):
                parts[k].append(v)
        if not parts["ids"]:
            continue
        ids, marks, start, length, window = (np.concatenate(v) for v in parts.values())
        length = length.astype(np.int64)
        of = np.repeat(np.arange(len(ids)), length)
        at = start[of] + _spread(np.zeros(len(ids), np.int64), length)
        found = np.sort(_found_earlier(window, ids[of], marks[of], at))
        if len(found):  # windows of a block stand in order, so neighbours join into runs
            cut = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(of[found]) != 0)]))
            first = found[cut]
            yield _runs_by_document(ids[of[first]], marks[of[first]], at[first], np.diff(np.append(cut, len(found))))


def _cut(size: int):
    """Drop the words that the found windows cover; the other words are joined by single spaces."""
    def run(batches):
        for batch in batches:
            starts, lengths = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            for row, to, data, offsets in text_slices(batch.column(batch.num_columns - 3)):
                w = find_words(data, offsets)
                count = np.diff(w.first)
                cover = np.zeros(len(w.start) + 1, np.int64)
                for d, (s, n) in enumerate(zip(starts[row:to].to_pylist(), lengths[row:to].to_pylist())):
                    if s:
                        at = w.first[d] + np.frombuffer(b"".join(s), np.uint32).astype(np.int64)
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + np.frombuffer(b"".join(n), np.uint32) + (size - 1), -1)
                kept = np.cumsum(cover[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(kept)])
                left = before[w.first[1:]] - before[w.first[:-1]]
                step = np.zeros(len(data) + 1, np.int8)
                step[w.start[kept]] += 1
                step[w.end[kept]] -= 1
                keep = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
                joined = np.flatnonzero(kept)
                joined = np.delete(joined, before[w.first[:-1]][left > 0])  # a document's first kept word
                data = data.copy()
                data[w.start[joined] - 1] = 0x20
                keep[w.start[joined] - 1] = True
                ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
                text = pa.StringArray.from_buffers(to - row, pa.py_buffer(ends), pa.py_buffer(data[keep]))
                columns = [c.slice(row, to - row) for c in batch.columns[:-3]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(count), pa.array(count - left), text], names=batch.schema.names)

    return run


def cut_repeated_passages(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = 20,
                          crowd: int = 10_000) -> DataFrame:
    """``docs`` without the passages of ``size`` or more words that stand earlier in the corpus.

    Earlier means a smaller ``doc_id`` (an integer; null comes first) or the same
    document, further up. Words are runs of characters other than ASCII white
    space. Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words
    joined by single spaces; equally named columns of ``docs`` are replaced.

    All windows are judged on the input, not on what is left of it. Null and
    empty texts have no words. Rows with equal id and text are one document and
    get equal results; rows with equal id and different texts are told apart by
    a hash of the text.

    ``crowd`` only steers how the work is dealt out: the windows of a block that
    occurs so often are spread over all tasks. These blocks are counted when
    this is called.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*added)
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("mark")]
    entry = to_arrow_schema(T._parse_datatype_string(_ENTRY))
    crowded = spark.sparkContext.broadcast(_crowded_blocks(docs.select(text), size, crowd))
    found = (docs.select(*keys, F.col(text)).mapInArrow(_send(size, buckets, entry, crowded), _ENTRY)
             .repartition(buckets, "bucket").mapInArrow(_look_up, _FOUND)
             .groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))
    kept = [F.col("d." + c) for c in docs.columns]
    rows = docs.select(F.struct("*").alias("d"), *keys).join(found, ["id", "mark"], "left")
    schema = T.StructType(docs.schema.fields + T._parse_datatype_string("n_words bigint, n_removed bigint, kept_text string").fields)
    return (rows.select(*kept, F.col("d." + text).alias("n_words"), F.col("starts").alias("n_removed"), F.col("lengths").alias("kept_text"))
            .mapInArrow(_cut(size), schema))
