"""Reusable aggregate and window operators, parameterised by column names.

Every operator here is built so that no single task has to hold a whole
entity or a whole group of repeated rows: values are summed per (entity, day)
before any window runs, and a window then sorts one row per distinct day.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  sums: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of non-NULL ``value`` over rows of the same ``keys`` with ``order`` not after this row's.

    Rows that tie on ``order`` share one value (a RANGE frame), and the total is
    NULL until some row contributes a value. The sum is taken per
    (keys, order) first, so the window sorts one row per distinct order value
    and a key with many repeated rows never lands whole in one task; the
    per-day totals are then joined back to the rows. Where ``df`` is costly, give
    the sum of ``value`` per (keys, order) as ``sums``, and ``df`` is computed once.
    """
    keys = list(keys)
    daily = df.groupBy(*keys, order).agg(F.sum(value).alias(value)) if sums is None else sums
    w = Window.partitionBy(*keys).orderBy(order)
    totals = daily.select(*keys, order, F.sum(value).over(w).alias(out))
    return df.join(totals, on=[*keys, order], how="inner")


def order_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Sort by 1-based column positions; a negative position sorts that column descending."""
    cols = [F.col(df.columns[abs(p) - 1]) for p in positions]
    return df.orderBy(*[c.desc() if p < 0 else c for c, p in zip(cols, positions)])


def value_counts(df: DataFrame, col: str, out_value: str, out_count: str) -> DataFrame:
    """One row per distinct value of ``col`` (NULL one group) with its count of non-NULL values."""
    return df.groupBy(F.col(col).alias(out_value)).agg(F.count(col).alias(out_count))


def matches_any(c: Column, starts: Sequence[str] = (), ends: Sequence[str] = (),
                contains: Sequence[str] = ()) -> Column:
    """Case-insensitive test that ``c`` starts with, ends with or contains any given text."""
    patterns = ([f"{s}%" for s in starts] + [f"%{s}" for s in ends] + [f"%{s}%" for s in contains])
    tests = [c.ilike(p) for p in patterns]
    return F.coalesce(functools.reduce(operator.or_, tests), F.lit(False))


def classify(c: Column, rules: dict, match_label: str, other_label: str) -> Column:
    """``match_label`` when ``c`` matches the rule set, else (NULL included) ``other_label``."""
    return F.when(matches_any(c, **rules), F.lit(match_label)).otherwise(F.lit(other_label))


def band(c: Column, bands: Sequence[tuple[str, float, float]], default: str) -> Column:
    """Label of the first (label, low, high) band holding ``c``, bounds inclusive; else ``default``."""
    expr = None
    for label, low, high in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """The exact median of non-NULL ``value`` per ``keys`` (NULL matching NULL): the mean of the middle two for an even count.

    Approximate quantiles just below and above the middle fence it in. Rows
    below the fence are only counted, so no group is ever gathered whole: about a
    five-hundredth of its values is ranked. ``df`` is read twice.
    """
    keys = list(keys)
    fences = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, [0.499, 0.501], 10000).alias("_fence"))
    fences = fences.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_n",
                           F.col("_fence")[0].alias("_low"), F.col("_fence")[1].alias("_high"))
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    near = df.join(fences, same).filter(F.col(value) <= F.col("_high"))
    below = F.col(value) < F.col("_low")
    # One row per distinct value inside the fence, and one for everything below it.
    counted = (near.groupBy(*keys, "_n", F.when(~below, F.col(value)).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")))
    ranked = counted.withColumn("_upto", upto).filter(F.col("_v").isNotNull())
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_n"), F.col("_v")))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_n"), F.col("_v")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(out))
