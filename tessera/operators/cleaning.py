"""Reusable cleaning operators: filling, splitting, recoding and de-duplicating.

Each takes a DataFrame and column names and returns a new DataFrame; unknown
columns pass through unchanged and keep their order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_minimum(df: DataFrame, key: str, col: str, out: str = "_fill") -> DataFrame:
    """The smallest non-NULL ``col`` per non-NULL ``key``, aggregated map-side before the shuffle."""
    return (df.filter(F.col(col).isNotNull() & F.col(key).isNotNull())
            .groupBy(key).agg(F.min(col).alias(out)))


def fill_from(df: DataFrame, donors: DataFrame, key: str, col: str) -> DataFrame:
    """Fill NULL ``col`` on rows with a non-NULL ``key`` from ``donors`` (``key``, ``_fill``).

    Only the rows that need a value are joined; the others pass straight
    through, so a key with many rows costs nothing unless its rows lack a value.
    """
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    filled = (df.filter(needs).join(donors.select(key, "_fill"), key, "left")
              .withColumn(col, F.col("_fill")).select(*df.columns))
    return df.filter(~needs).unionByName(filled)


def fill_from_group(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill NULL ``col`` with the smallest non-NULL ``col`` among rows of the same non-NULL ``key``."""
    return fill_from(df, group_minimum(df, key, col), key, col)


def split_first(c: Column, sep: str) -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it) of ``c``, nothing trimmed.

    Without ``sep`` the first part is the whole text and the second NULL. The
    second part is cut to the length of ``c`` without trailing spaces.
    """
    pos = F.instr(c, sep)
    head = F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)
    tail = F.when(pos > 0, F.substring(c, pos + len(sep), F.length(F.rtrim(c))))
    return head, tail


def split_from_right(df: DataFrame, col: str, outputs: Mapping[str, int], max_parts: int = 4,
                     seps: str = ",.") -> DataFrame:
    """Add one column per ``outputs`` entry: the n-th part of ``col`` counted from the right.

    Any character of ``seps`` separates parts. A part is NULL when missing or
    empty, and every part is NULL when ``col`` has more than ``max_parts``
    parts. The text is split once per row into a temporary array; all
    separators are first mapped to one, so the split needs no regex engine.
    """
    unified = F.translate(F.col(col), seps[1:], seps[0] * (len(seps) - 1))
    parts = F.split(unified, "\\" + seps[0], -1)
    split = df.withColumn("_parts", parts)
    few = F.size("_parts") <= max_parts
    return (split.withColumns({name: F.when(few, F.nullif(F.try_element_at("_parts", F.lit(-n)), F.lit("")))
                               for name, n in outputs.items()})
            .drop("_parts"))


def recode(c: str, mapping: Mapping[str, str]) -> Column:
    """Replace values that, upper-cased and without trailing spaces, equal a key; keep the rest."""
    norm = F.upper(F.rtrim(F.col(c)))
    expr = None
    for key, value in mapping.items():
        cond = norm == F.lit(key.upper())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.col(c))


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one row per ``keys`` group (NULL matching NULL): the one with the lowest ``order``.

    Filtering on ``row_number() == 1`` lets Spark cut each group to one row
    per task before the shuffle, so a large group of copies never moves whole.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def removed_by_keep_first(df: DataFrame, keys: Sequence[str], order: str,
                          columns: Sequence[str], kept: str) -> DataFrame:
    """The rows ``keep_first`` removes, with the surviving ``order`` value as ``kept``.

    Rows are counted per (keys, order) first, so copies collapse map-side; the
    group's lowest ``order`` is found over those counts, and each removed row
    is then reproduced as many times as it occurs.
    """
    extra = [c for c in columns if c not in (*keys, order)]
    counted = df.groupBy(*keys, order, *extra).agg(F.count(F.lit(1)).alias("_n"))
    lowest = counted.groupBy(*keys).agg(F.min(order).alias(kept))
    lowest = lowest.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], kept)
    on = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    removed = F.when(F.col(order) == F.col(kept), F.col("_n") - 1).otherwise(F.col("_n"))
    return (counted.join(lowest, on)
            .select(*columns, kept, removed.alias("_removed"))
            .filter(F.col("_removed") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_removed"))))
            .select(*columns, kept))
