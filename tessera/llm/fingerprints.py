"""Fingerprints of documents: a hash tree over their sections, paragraphs and runs of words.

Equal texts have equal roots. Where two roots differ, the branches tell which
paragraphs were edited, and the runs of words that both trees hold tell how much
the texts still have in common. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sections end at an empty line, paragraphs at a line break, leaves after six words or a sentence. Together they hold the whole text.
SECTION, PARAGRAPH = "\n\n", "\n"
LEAF = r"(?:[^\s.!?]++\s*+){1,6}+[\s.!?]*+|[\s.!?]++"


def _short(node: Column) -> Column:
    return F.hex(F.shiftrightunsigned(node, 32))


def hash_tree(text: Column) -> Column:
    """array of sections, each an array of paragraphs, each an array of leaf hashes; a null text is an empty one."""
    leaves = lambda p: F.transform(F.regexp_extract_all(p, F.lit(LEAF), F.lit(0)), lambda x: F.xxhash64(x))
    paragraphs = lambda s: F.transform(F.split(s, PARAGRAPH, -1), leaves)
    return F.transform(F.split(F.coalesce(text, F.lit("")), SECTION, -1), paragraphs)


def fingerprint(tree: Column) -> Column:
    """The tree as text: a root of 64 digits, then ``|section``, ``:paragraph`` and ``.leaf`` for each node, depth first."""
    def paragraph(leaves):
        return F.concat(F.lit(":"), _short(F.xxhash64(leaves)), F.lit("."), F.array_join(F.transform(leaves, _short), "."))

    def section(paragraphs):
        node = F.xxhash64(F.transform(paragraphs, lambda p: F.xxhash64(p)))
        return F.concat(F.lit("|"), _short(node), F.array_join(F.transform(paragraphs, paragraph), ""))

    branches = F.array_join(F.transform(tree, section), "")
    return F.concat(F.sha2(branches, 256), branches)


def leaves(tree: Column) -> Column:
    """The distinct leaves of a tree."""
    return F.array_distinct(F.flatten(F.flatten(tree)))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two arrays of distinct leaves have in common, 1 for two empty ones."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """(first, last) paragraph of ``a``, counted from 1, between which it differs from ``b``; null if no branch differs.

    ``last`` is below ``first`` where ``b`` only has more paragraphs.
    """
    nodes = lambda tree: F.transform(F.flatten(tree), lambda p: F.xxhash64(p))
    same = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
    x, y = nodes(a), nodes(b)
    front, back = same(x, y), same(F.reverse(x), F.reverse(y))
    return F.when(front > 0, F.struct(front.alias("first"), (F.size(x) - back + 1).alias("last")))


def compare_texts(docs: DataFrame, others: list[str], *, text: str = "text") -> DataFrame:
    """Fingerprint each row's ``text``, and hold it against the row's other texts.

    Adds ``fingerprint``, and for each column of ``others`` its own
    ``<column>_fingerprint``, ``<column>_likeness`` (0 to 1) and ``<column>_edited``,
    the paragraphs of ``text`` that differ from it. Columns of these names are
    replaced. A null text counts as an empty one; equal texts are alike by 1.
    """
    rows = docs.withColumns({f"_tree_{i}": hash_tree(F.col(c)) for i, c in enumerate([text, *others])})
    rows = rows.withColumns({f"_leaves_{i}": leaves(F.col(f"_tree_{i}")) for i in range(len(others) + 1)})
    new = {"fingerprint": fingerprint(F.col("_tree_0"))}
    for i, c in enumerate(others, 1):
        new |= {f"{c}_fingerprint": fingerprint(F.col(f"_tree_{i}")), f"{c}_likeness": likeness(F.col("_leaves_0"), F.col(f"_leaves_{i}")),
                f"{c}_edited": edited_paragraphs(F.col("_tree_0"), F.col(f"_tree_{i}"))}
    return rows.withColumns(new).drop(*(f"_{kind}_{i}" for kind in ("tree", "leaves") for i in range(len(others) + 1)))
