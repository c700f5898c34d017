"""Table reads and writes on Spark's catalog and file system.

Spark's Parquet tables cannot be updated in place, so every step that changes
a table returns a new DataFrame, and jobs write their results to new
locations. Each run writes its own folder and re-points the table's name at
it, so a rerun after a stop gives the same named tables instead of appending
to them, and no earlier files are removed.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snake_case(name: str) -> str:
    """A column name trimmed, lower-cased, and with non-alphanumeric runs and case breaks as ``_``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (``[UniqueID ]`` becomes ``unique_id``), failing on collisions."""
    names = [snake_case(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalising: {clashes}")
    return df.toDF(*names)


def fresh_location(root: str) -> str:
    """A new folder below ``root`` for one run's copy of a table; earlier runs' folders are left alone."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_named_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` in a new folder below ``root`` and point catalog table ``name`` at it.

    A rerun writes a new folder and re-points the name, so the named table
    holds exactly the new rows; dropping the old name removes no files.
    """
    spark = df.sparkSession
    location = fresh_location(root)
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet at ``path``, or return None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists, so restaging is repeatable."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_staging_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create an empty, typed catalog table stored at ``path`` (a folder not yet written)."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def insert_by_name(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name and casting to the table's types."""
    target = df.sparkSession.table(name).schema
    df.select([df[f.name].cast(f.dataType).alias(f.name) for f in target]).write.insertInto(name)


def stage(df: DataFrame, name: str, schema: T.StructType, root: str) -> DataFrame:
    """Drop, create empty (in a new folder below ``root``) and fill a typed table, then read it back."""
    spark = df.sparkSession
    drop_table(spark, name)
    create_staging_table(spark, name, schema, fresh_location(root))
    insert_by_name(df, name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a named view, replacing any earlier one, and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
