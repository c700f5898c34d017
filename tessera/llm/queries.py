"""Corpus preparation queries: each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_copies as near
from tessera.llm import passages, phrases, tokens
from tessera.llm.alignment import align_tokens
from tessera.llm.conversations import plan_repairs, repair_turns
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import judge_quality
from tessera.llm.rule_classifier import fit_rules
from tessera.llm.secrets import find_secrets, spans_text
from tessera.llm.statistics import with_statistics
from tessera.llm.url_rules import Rule, judge_urls
from tessera.session import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the items they come from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = phrases.find_passages(docs, _table(spark, data_dir, "benchmark"))
    items = F.array_sort("items")
    n_hit = phrases.hit_count(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that stand earlier in the corpus are cut."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.cut_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest id among its exact and near copies."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near.near_copy_groups(docs).select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from a token table."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = tokens.write_token_table(_table(spark, data_dir, "documents"), path)
    return tokens.read_token_table(table).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the voting rules keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good_probability")


def quality_scores(spark: SparkSession, data_dir: str, most_labels: int = 40_000) -> DataFrame:
    """Quality score of each document from rules learnt on labelled ones.

    A fifth of the documents, chosen by a checksum of the id, is never learnt
    from. The rules are fitted to about ``most_labels`` of the other labelled
    rows, chosen by a hash of the id; labels that contradict each other are left out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    rows = stored(with_statistics(_table(spark, data_dir, "documents"), "text", F.col("doc_id")), "statistics")
    labels = (_table(spark, data_dir, "labels").where("quality in (0, 1)").where(~held_out)
              .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other").drop("other"))
    share = min(1.0, most_labels / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = stored(rows.join(F.broadcast(sample), "doc_id"), "labelled")  # about most_labels small rows at most
    model = fit_rules(labelled.coalesce(6), "label")  # every pass of the fit then takes few tasks
    scored = rows.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and all spans."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 8192 tokens: their ids, and the documents they come from."""
    return pack_documents(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


#: Verdicts a team has written down; they also teach the filter about other URLs.
URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which written rule."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's ids of two tokenizers match, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")


def _digests(batches):
    """A checksum of the ``role:text`` lines of each conversation, whose rows follow each other."""
    now, digest, kind = [], None, None
    for batch in batches:
        kind, out = batch.schema.field(0).type, []
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if now == [conv]:
                digest.update(b"\n")
            else:
                if now:
                    out.append((*now, digest.hexdigest()))
                now, digest = [conv], hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (kind, pa.string()))], ["id", "digest"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array(now, kind), pa.array([digest.hexdigest()])], ["id", "digest"])


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of the repaired turns for each of ``conversations`` (conv_id)."""
    plans = stored(plan_repairs(turns), "plans")
    kind = plans.schema["conv_id"].dataType.simpleString()
    digests = repair_turns(turns, plans).mapInArrow(_digests, f"id {kind}, digest string")
    ids = conversations.select(F.col("conv_id").alias("of"))
    found = ids.join(plans, F.col("of").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("of").eqNullSafe(F.col("id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("of").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
