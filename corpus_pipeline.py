"""Prepare a text corpus for training: drop poor, copied and leaked documents, hide secrets, pack the rest.

``STAGES`` lists the steps. Each takes ``(spark, docs, data_dir)``; its result is
written as Parquet and read again as the next step's ``docs``. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_copies import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.phrases import find_passages
from tessera.llm.quality_rules import judge_quality
from tessera.llm.secrets import find_secrets
from tessera.session import stored


def _wrapped(docs: DataFrame) -> DataFrame:
    """Each row in one column beside its text, so that no column name can clash."""
    return docs.select(F.struct("*").alias("row"), "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep. Null, empty and very short texts go."""
    return judge_quality(_wrapped(docs), keys=("row",)).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; texts without words are no copies of each other."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; null and empty texts hold none.

    One that does goes whole: cutting the passage would leave its context to learn from.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(_wrapped(docs), items).where(F.size("hits") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced; ``n_chars`` follows the text. A null text stays null."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text")
    clean = find_secrets(rows, _tokenizer("byte_bpe_50k.tiktoken"), clean=True)
    length = lambda: F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[(F.col("text") if c == "text" else length() if c == "n_chars" else F.col("row")[c]).alias(c) for c in docs.columns])


def pack_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with token ids; null and empty texts add only an end token."""
    return pack_documents(docs, _tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
