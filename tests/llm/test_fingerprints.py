"""Hash trees of texts against plain comparisons of their parts."""

import re

from tessera.llm.fingerprints import LEAF, compare_texts

TEXTS = ["", None, "One.", "One. ", "One.\n", "\n", "\n\n", "a b c d e f g h. i\nj", "First line here.\nSecond line.\n\nNew section! With two sentences?\nEnd",
         "First line here.\nSecond lime.\n\nNew section! With two sentences?\nEnd", "x" * 100_000, "é ß 日本 " * 5000, "... !!! ...", "w " * 3000]


def parts(text):
    return {leaf for p in (text or "").split("\n") for leaf in re.findall(LEAF, p)}


def test_against_plain_comparison(spark):
    rows = [(i, j, a, b) for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS)]
    found = compare_texts(spark.createDataFrame(rows, "i int, j int, text string, other string"), ["other"]).drop("text", "other").collect()
    assert len(found) == len(rows)
    for r in found:
        a, b = TEXTS[r.i] or "", TEXTS[r.j] or ""
        assert (r.fingerprint == r.other_fingerprint) == (r.fingerprint[:64] == r.other_fingerprint[:64]) == (a == b)
        x, y = parts(a), parts(b)
        assert r.other_likeness == (2 * len(x & y) / (len(x) + len(y)) if x or y else 1)
        assert (r.other_edited is None) == (a.split("\n\n") == b.split("\n\n") or [p for s in a.split("\n\n") for p in s.split("\n")] == [p for s in b.split("\n\n") for p in s.split("\n")])


def test_edits_are_located(spark):
    cases = [("a\nb\nc\nd", "a\nX\nc\nd", (2, 2)), ("a\nb\nc\nd", "a\nb\nc\nX", (4, 4)), ("a\nb\nc", "a\nb\nc\nd", (4, 3)), ("a\nb\nc", "X\nb\nY", (1, 3))]
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, text string, other string")
    got = {r.i: tuple(r.other_edited) for r in compare_texts(df, ["other"]).collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "text string, other string, fingerprint int")
    assert compare_texts(empty, ["other"]).count() == 0
    row = compare_texts(spark.createDataFrame([("a", None, 5)], empty.schema), ["other"]).first()
    assert len(row.fingerprint) > 64 and row.other_likeness == 0
