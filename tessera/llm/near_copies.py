"""Group near copies of texts by the similarity of their weighted word shingles.

Each text is a set of runs of ``size`` words, weighted by how often they occur.
ProbMinHash turns it into registers whose chance of agreement between two texts
is their probability Jaccard similarity: every shingle sends arrivals at
exponential distances, faster for a larger weight, each to a random register,
and the earliest arrival holds it. A shingle stops once its next arrival would
come after every register is taken. Bands of registers name candidates, and the
exact Jaccard similarity of the distinct shingles decides. A line that one text
repeats often would fill its registers and hide its copies, so texts with
repeated shingles also get the bands of their distinct shingles, all of weight 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import find_words, mix, text_slices, window_hashes
from tessera.operators.graphs import connected_components
from tessera.session import stored

_NO_ID = np.iinfo(np.int64).min
_STEP, _REGISTER = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int):
    """Distinct (document, shingle, occurrences); a text of fewer words is one shingle."""
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    left = np.repeat(first[1:], count) - np.arange(len(hashes))
    runs = window_hashes(hashes, size)
    full = left[:len(runs)] >= size
    x, d = runs[full], doc[:len(runs)][full]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = [mix(np.bitwise_xor.reduce(mix(hashes[first[i]:first[i + 1]] + np.arange(1, count[i] + 1, dtype=np.uint64))[None], axis=1)) for i in short]
        x, d = np.concatenate([x, *own]), np.concatenate([d, short])
    key = x ^ mix(d.astype(np.uint64))
    order = np.argsort(key)
    new = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])) if len(key) else np.empty(0, np.int64)
    weight = np.diff(np.append(new, len(key)))
    return d[order[new]], x[order[new]], weight


def registers(doc: np.ndarray, x: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """For each document, the shingle that first arrived at each of ``size`` registers."""
    time = np.full(n_docs * size, np.inf)
    held = np.zeros(n_docs * size, np.uint64)
    now, limit, turn = np.zeros(len(x)), np.full(n_docs, np.inf), np.zeros(1, np.uint64)
    while len(x):
        turn = turn + np.uint64(1)
        r = mix(x + turn * _STEP)
        now = now - np.log(((r >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        early = now < limit[doc]
        doc, x, weight, now, r = doc[early], x[early], weight[early], now[early], r[early]
        at = doc * size + (mix(r ^ _REGISTER) % np.uint64(size)).astype(np.int64)
        np.minimum.at(time, at, now)
        won = time[at] == now
        held[at[won]] = x[won]
        live = np.unique(doc)
        limit[live] = time.reshape(n_docs, size)[live].max(axis=1)
    return held.reshape(n_docs, size)


def _bands(held: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of registers, by document."""
    held = held.reshape(len(held), bands, rows)
    band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), held.shape[:2])
    for i in range(rows):
        band = mix(band + held[:, :, i])
    return band


def _sign(size: int, bands: int, rows: int):
    """Texts to their bands: by weighted shingles, and by distinct ones where that differs."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in text_slices(batch.column(2)):
                w = find_words(data, offsets)
                doc, x, weight = shingles(w.hash, w.first, size)
                band = _bands(registers(doc, x, weight, to - row, bands * rows), bands, rows)
                n = np.where(np.diff(w.first) > 0, bands, 0)
                again = np.unique(doc[weight > 1])  # without repeats, both kinds of bands are the same
                own = np.isin(doc, again)
                plain = _bands(registers(np.searchsorted(again, doc[own]), x[own], np.ones(own.sum()), len(again), bands * rows), bands, rows)
                new = plain != band[again]
                of = np.concatenate([np.repeat(np.arange(to - row), n), np.repeat(again, new.sum(axis=1))])
                values = np.concatenate([band[n > 0].ravel(), plain[new]])[np.argsort(of, kind="stable")].view(np.int64)
                ends = np.cumsum(np.bincount(of, minlength=to - row))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), batch.column(1).slice(row, to - row), lists], ["id", "copy", "bands"])

    return run


def _sets(size: int):
    """Texts to their distinct shingles, as 32-bit hashes."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in text_slices(batch.column(1)):
                w = find_words(data, offsets)
                doc, x, _ = shingles(w.hash, w.first, size)
                order = np.argsort(doc, kind="stable")
                ends = np.searchsorted(doc[order], np.arange(to - row + 1))
                x = (x[order] >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), pa.array(
                    [x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["copy", "shingles"])

    return run


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two sets' members that both have; each array holds distinct values."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def _similar(threshold: float):
    def run(batches):
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            ok = [jaccard(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= threshold for a, b in zip(left, right)]
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingles are similar enough."""
    x, y = (sets.select(F.col("copy").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
    found = pairs.join(x, "a").join(y, "b").select("a", "b", "a_shingles", "b_shingles")
    return stored(found.mapInArrow(_similar(threshold), pairs.schema), "links")


def _each(batches):
    """Texts (copy, shingles) to one row for each shingle, with the size of its text."""
    for batch in batches:
        sets = [np.frombuffer(x, np.uint32) for x in batch.column(1).to_pylist()]
        for start in range(0, len(sets), 256):
            part = sets[start:start + 256]
            sizes = np.array([len(x) for x in part])
            of = np.repeat(np.arange(len(part)), sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(start + of)), pa.array(np.concatenate(part).view(np.int32)),
                                              pa.array(sizes[of])], ["copy", "shingle", "size"])


def _pairs_between_groups(texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs (x, y) of ``texts`` (copy, root) in different groups that can be similar enough.

    If all texts order their shingles alike, two similar ones share one of their
    first few. The order is by the number of groups that have a shingle: those of
    a single group come first and make no pairs, common lines come last. So only
    a text that shares most of its shingles with other groups is paired at all,
    and only with texts of about its size. Groups are paired before their texts,
    so copies within a group cost nothing.
    """
    texts = stored(texts.join(sets, "copy").select("copy", "shingles", "root"), "undecided")
    each = texts.select("copy", "shingles").mapInArrow(_each, "copy binary, shingle int, size bigint")
    by_group = texts.select("root", "shingles").mapInArrow(_each, "copy binary, shingle int, size bigint")
    spread = by_group.select("shingle", F.xxhash64("copy").alias("group")).distinct().groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = each.join(spread, "shingle").groupBy("copy", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    # The shingles of a single group fill the first places.
    alone = F.col("size") - F.size("common")
    few = F.col("size") - F.ceil(threshold * F.col("size") - 1e-9) + 1
    first = own.withColumns({"alone": alone, "few": few}).where("few > alone")
    placed = first.select("copy", "size", "alone", F.posexplode(F.slice("common", F.lit(1), (F.col("few") - F.col("alone")).cast("int"))))
    rare = stored(placed.join(texts.select("copy", "root"), "copy")
                  .select("copy", "root", "col.shingle", (F.col("alone") + F.col("pos") + 1).alias("place"), "size"), "rare")
    # From a similar pair's first common shingle on, enough of both texts is left to be shared. That bounds
    # its place in the smaller text, and the smaller text's size by its place in the larger one.
    share = threshold / (1 + threshold)
    step = lambda size, slack: F.floor(F.log(size) / math.log(1.05) + slack)
    small = rare.where(F.col("place") <= F.col("size") - F.ceil(2 * share * F.col("size") - 1e-9) + 1).withColumn("step", step(F.col("size"), 0))
    least = threshold * F.col("size") - 1e-6
    most = F.least(F.col("size"), (F.col("size") - F.col("place") + 1) / share - F.col("size") + 1e-6)
    large = rare.where(most >= least).withColumn("step", F.explode(F.sequence(step(least, -1e-6), step(most, 1e-6))))
    x, y = (rows.select("shingle", "step", *[F.col(c).alias(f"{side}_{c}") for c in ("root", "copy", "place", "size")])
            for side, rows in (("x", small), ("y", large)))
    groups = lambda rows, root: rows.select("shingle", "step", root).distinct()
    met = groups(x, "x_root").join(groups(y, "y_root"), ["shingle", "step"]).where("x_root <> y_root")
    left = 1 + F.least(F.col("x_size") - F.col("x_place"), F.col("y_size") - F.col("y_place"))
    enough = (F.col("x_size") <= F.col("y_size")) & (left + 1e-6 >= share * (F.col("x_size") + F.col("y_size")))
    return (met.join(x, ["shingle", "step", "x_root"]).join(y, ["shingle", "step", "y_root"]).where(enough)
            .select(F.col("x_copy").alias("x"), F.col("y_copy").alias("y")))


def _groups(shared: DataFrame, sets: DataFrame, threshold: float) -> DataFrame | None:
    """Groups (node, root) joined by verified links between different texts that share a band.

    In each band, the text that meets most others there and elsewhere stands for
    the rest, so a band costs one comparison per text and not one per pair. Texts
    that it does not link are compared again, between the groups found so far,
    until a round finds nothing new. At last, all texts that share a band with
    another group are compared with every text of other groups that can be
    similar enough, however many share the band (see ``_pairs_between_groups``).
    """
    met = shared.groupBy("copy").agg(F.sum("n").alias("met"))
    member = stored(shared.select("copy", "band", "n").join(met, "copy"), "bands")
    groups, tried = None, None

    def rooted() -> DataFrame:
        if groups is None:
            return member.withColumn("root", F.col("copy"))
        return member.join(groups, F.col("copy") == F.col("node"), "left").select(*member.columns, F.coalesce("root", "copy").alias("root"))

    def untried(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        return stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")

    while True:
        parts = rooted().groupBy("band", "root").agg(F.max(F.struct("met", "copy")).alias("own"))
        hubs = parts.groupBy("band").agg(F.max(F.struct("own", "root")).alias("hub"))
        pairs = untried(parts.join(hubs, "band").where(F.col("root") != F.col("hub.root"))
                        .select(F.col("own.copy").alias("x"), F.col("hub.own.copy").alias("y")))
        found = _links(pairs, sets, threshold)
        tried = pairs if tried is None else tried.union(pairs)
        if found.isEmpty():
            break
        groups = connected_components(found if groups is None else found.union(groups))
    several = rooted().groupBy("band").agg((F.min("root") != F.max("root")).alias("several")).where("several")
    undecided = rooted().join(several, "band", "left_semi").select("copy", "root").distinct()
    found = _links(untried(_pairs_between_groups(undecided, sets, threshold)), sets, threshold)
    if found.isEmpty():
        return groups
    return connected_components(found if groups is None else found.union(groups))


def near_copy_groups(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = 5,
                     threshold: float = 0.8, bands: int = 25, rows: int = 5) -> DataFrame:
    """One row (doc_id, copy, group_id) for each document: its group's smallest ``doc_id``.

    ``copy`` is a digest of the text: equal texts are one group from the start.
    Different texts are linked if the Jaccard similarity of their shingles is at
    least ``threshold``; groups are the connected components. A text of
    fewer than ``size`` words is a single shingle. Null texts and texts without
    words are never copies: each forms a group of its own id. A null id comes
    before all others. With the defaults, two texts at the threshold share a
    band with a chance above 0.9999.
    """
    ids = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id")
    keyed = docs.select(ids, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("string"))).alias("copy"), F.col(text).alias("text"))
    signed = stored(keyed.mapInArrow(_sign(size, bands, rows), "id bigint, copy binary, bands array<bigint>"), "signatures")
    texts = signed.where(F.size("bands") > 0).groupBy("copy").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = texts.select("copy", "id", F.explode("bands").alias("band"))
    several = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(several, "band"), "shared")
    wanted = (keyed.join(shared.select("id", "copy").distinct(), ["id", "copy"])
              .groupBy("id", "copy").agg(F.first("text").alias("text")).select("copy", "text"))
    sets = stored(wanted.mapInArrow(_sets(size), "copy binary, shingles binary"), "shingles")
    groups = _groups(shared, sets, threshold)
    if groups is None:
        groups = docs.sparkSession.createDataFrame([], "node binary, root binary")
    rooted = (texts.select("copy", "id").join(groups, F.col("copy") == F.col("node"), "left")
              .select("copy", "id", F.coalesce("root", "copy").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("group_id")), "root").select("copy", "group_id")
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return (signed.select("id", "copy").join(named, "copy", "left")
            .select(real("id").alias("doc_id"), "copy", F.when(F.col("group_id").isNull(), real("id")).otherwise(real("group_id")).alias("group_id")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Options are those of ``near_copy_groups``. Of rows with equal id and text one stays.
    """
    text, doc_id = options.get("text", "text"), options.get("doc_id", "doc_id")
    groups = near_copy_groups(docs, **options)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "copy").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id"),
                        F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("copy"))
    return keyed.join(first, ["id", "copy"]).groupBy("id", "copy").agg(F.first("row").alias("row")).select("row.*")
