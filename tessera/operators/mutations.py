"""Table changes as transformations.

Spark's Parquet tables cannot be updated in place, so each change a table
would undergo (a new column, an update, a delete, dropped columns) is a
function returning a new DataFrame, to be written to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_column(df: DataFrame, name: str, type_: str) -> DataFrame:
    """Append an all-NULL column of the given type."""
    if name in df.columns:
        raise ValueError(f"column already exists: {name}")
    return df.withColumn(name, F.lit(None).cast(type_))


def update_column(df: DataFrame, name: str, value: Column, where: Column | None = None) -> DataFrame:
    """Overwrite ``name`` with ``value`` (on rows where ``where`` is true), keeping its type."""
    type_ = df.schema[name].dataType
    new = value if where is None else F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(name))
    return df.withColumn(name, new.cast(type_))


def update_from(df: DataFrame, donors: DataFrame, key: str, name: str, value: str,
                where: Column | None = None) -> DataFrame:
    """Set ``name`` from the joined donor row's ``value`` where ``where`` holds and a donor exists.

    ``donors`` must hold at most one row per ``key``; the row count never
    changes, and unmatched rows keep their value.
    """
    d = donors.select(F.col(key).alias("_donor_key"), F.col(value).alias("_donor_value"))
    joined = df.join(d, df[key] == d["_donor_key"], "left")
    matched = F.col("_donor_key").isNotNull()
    cond = matched if where is None else matched & F.coalesce(where, F.lit(False))
    type_ = df.schema[name].dataType
    return (joined.withColumn(name, F.when(cond, F.col("_donor_value")).otherwise(F.col(name)).cast(type_))
            .select(*df.columns))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, failing if any is missing (Spark would ignore it silently)."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)
