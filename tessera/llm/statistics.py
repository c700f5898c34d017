"""Statistics of whole texts as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = r"\x20\x09-\x0D"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{_WHITE}]+"), "")


def _count(text: Column, chars: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{chars}]"))


def _repeat_words(w: Column) -> Column:
    """Words in runs of three words that the text holds twice or more, the first included."""
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda j, k: F.coalesce(F.get(s, j)["h"] == F.get(s, k)["h"], F.lit(False))
            marked = F.transform(s, lambda x, j: F.when(same(j, j - 1) | same(j, j + 1), x["i"]))
            return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end"))
        return F.aggregate(bind(ordered, places), start, add, lambda a: a["n"])

    runs = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))


def text_statistics(text: Column) -> Column:
    """A struct of counts, all bigint; a null text counts as an empty one.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words in three-word runs that the text holds at least twice.
    """
    def of(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{_WHITE}]"))
        pair = F.struct(words(t).alias("w"), lines.alias("l"))
        counts = lambda x: {
            "n_words": F.size(x["w"]), "word_chars": F.length(F.array_join(x["w"], "")),
            "n_symbols": _count(t, "#*$%&|<>"), "n_dup_lines": F.size(x["l"]) - F.size(F.array_distinct(x["l"])),
            "n_repeat_words": _repeat_words(x["w"]), "n_lines": F.size(x["l"]),
            "n_distinct_words": F.size(F.array_distinct(x["w"])), "n_upper": _count(t, "A-Z"),
            "n_digits": _count(t, "0-9"), "n_exclaims": _count(t, "!?"), "n_stops": _count(t, ".,;:"),
            "longest_word": F.coalesce(F.array_max(F.transform(x["w"], F.length)), F.lit(0)),
        }
        return bind(pair, lambda x: F.struct(*[v.cast("bigint").alias(k) for k, v in counts(x).items()]))

    return bind(F.coalesce(text, F.lit("")), of)


def ratios(s: Column | None = None) -> dict[str, Column]:
    """Statistics per word, character or line, comparable between texts of any length."""
    c = (lambda n: F.col(n)) if s is None else (lambda n: s[n])
    per = lambda a, b: c(a) / F.greatest(c(b), F.lit(1))
    return {
        "symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"), "distinct_share": per("n_distinct_words", "n_words"),
        "upper_share": per("n_upper", "word_chars"), "digit_share": per("n_digits", "word_chars"),
        "exclaim_share": per("n_exclaims", "n_words"), "stop_share": per("n_stops", "n_words"),
        "word_length": per("word_chars", "n_words"), "longest_word": c("longest_word").cast("double"),
        "words": F.log1p(c("n_words").cast("double")), "words_per_line": per("n_words", "n_lines"),
    }


def with_statistics(docs: DataFrame, text: str, *keys: Column) -> DataFrame:
    """``keys`` and the text statistics of each row, as flat columns."""
    return docs.select(*keys, text_statistics(F.col(text)).alias("s")).select("*", "s.*").drop("s")
