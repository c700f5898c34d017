"""Tables that streams write batch by batch, kept in few folders without removing any.

Every batch writes one folder of its own. Some batches also take over what
earlier ones wrote: of the first ``n`` batches, the last one holds as many as
the largest power of ``fanout`` that divides ``n``. With a ``fanout`` of two, the
rows so far lie in at most ``log2(n) + 1`` folders, and a row is written again at
most ``log2(n)`` times; a larger one suits large tables, since it keeps more
folders but writes rows again less often. A table keeps one ``fanout`` for good.
A batch never reads the folder that it writes, so one that is rerun after a stop
finds what it found the first time and replaces only its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The batch that wrote a row, in tables where later rows replace earlier ones.
BATCH = "_batch"


def _held(count: int, fanout: int) -> int:
    """How many batches the folder of the last of ``count`` batches holds."""
    held = 1
    while count % (held * fanout) == 0:
        held *= fanout
    return held


def folders(count: int, fanout: int = 2) -> list[int]:
    """Numbers of the batches whose folders hold the first ``count`` batches, newest first."""
    found = []
    while count:
        found.append(count - 1)
        count -= _held(count, fanout)
    return found


def _read(spark: SparkSession, path: str, schema: StructType | str, batches: list[int]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch-{i}" for i in batches])


def read_batches(spark: SparkSession, path: str, schema: StructType | str, count: int, fanout: int = 2) -> DataFrame:
    """What the first ``count`` batches wrote at ``path``."""
    return _read(spark, path, schema, folders(count, fanout))


def write_batch(rows: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None,
                fanout: int = 2) -> None:
    """Write a batch's ``rows`` at ``path``, with those of the earlier batches that it takes over.

    ``merge`` reduces the rows of several batches to what readers need of them.
    """
    first = batch_id + 1 - _held(batch_id + 1, fanout)
    older = [i for i in folders(batch_id, fanout) if i >= first]
    if older:
        rows = rows.unionByName(_read(rows.sparkSession, path, rows.schema, older))
        rows = merge(rows) if merge else rows
    rows.write.mode("overwrite").parquet(f"{path}/batch-{batch_id}")


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key, the rows that the last batch wrote."""
    last = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).filter(F.col(BATCH) == F.col("_last")).drop("_last")


def without_replaced(rows: DataFrame, written: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` no later batch has written again.

    ``written`` lists keys with the batches that wrote them, at least those
    written more than once. It is mostly small, and then ``rows`` are not shuffled.
    """
    last = written.groupBy(F.col(key).alias("_key")).agg(F.max(BATCH).alias("_last"))
    return rows.join(last, (F.col(key) == F.col("_key")) & (F.col(BATCH) < F.col("_last")), "left_anti")


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many batches the stream with this checkpoint has finished, by its commit log."""
    try:
        files = spark.read.text(f"{checkpoint}/commits").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return max((int(f.rsplit("/", 1)[1]) + 1 for f in files), default=0)
