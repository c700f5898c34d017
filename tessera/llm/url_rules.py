"""Allow or block URLs by written rules, and by token combinations mined from URLs judged before."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCKED = "verdict=block"


class Rule(NamedTuple):
    """Holds for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """Distinct parts of a URL, marked by where they stand; numbers in the path count as one."""
    path, query = path_of(url), F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    mark = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind + "="), x))
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.coalesce(F.array_distinct(F.concat(
        mark("host", F.split(host_of(url), r"\.")), mark("path", F.split(F.regexp_replace(path, "[0-9]+", "0"), r"[/.]")), mark("query", names))),
        F.array().cast("array<string>"))


def mine_rules(judged: DataFrame, *, support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """(tokens, key) of combinations that mean ``block``, from rows (tokens, verdict).

    A combination counts if it occurs in the share ``support`` of all URLs, all
    of these blocked, and in two at least, and if at least the share ``confidence``
    of its URLs are blocked. Those that hold a token which is a rule by itself
    are left out, since they add nothing. ``key`` is the rarest token of each. No
    rows, or none blocked, give no rules.
    """
    n, blocked = judged.agg(F.count("*"), F.count_if(F.col("verdict") == "block")).first()
    if not blocked:
        return judged.sparkSession.createDataFrame([], "tokens array<string>, key string")
    baskets = judged.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(_BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, 2 / n)), minConfidence=confidence).fit(baskets)
    rules = stored(mined.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(F.col("antecedent").alias("tokens")), "url-rules")
    parts = rules.select("tokens", F.explode("tokens").alias("token"))
    alone = rules.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"))
    covered = parts.where(F.size("tokens") > 1).join(alone, "token", "left_semi").select("tokens").distinct()
    often = judged.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rarest = (parts.join(covered, "tokens", "left_anti").join(often, "token")
              .groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("key")))
    return stored(rarest, "url-rules")


def judge_urls(pages: DataFrame, rules: list[Rule], *, url: str = "url", **mining) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace equally named columns.

    The longest written rule that fits decides. The other URLs are blocked if
    they hold a token combination that marks blocked ones among those the
    written rules judge, else allowed. Combinations are found through an index
    on their rarest token. A null URL, or one without ``://``, has an empty host
    and path. Verdicts depend on the URL alone, so repeated rows agree.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    known = stored(urls.select("url", written_rule(rules, host_of(F.col("url")), path_of(F.col("url")))["verdict"].alias("verdict"),
                               url_tokens(F.col("url")).alias("tokens")), "urls")
    mined = mine_rules(known.where("verdict is not null").select("tokens", "verdict"), **mining)
    blocked = (known.where("verdict is null").select("url", F.col("tokens").alias("own"), F.explode("tokens").alias("key"))
               .join(mined, "key").where(F.size(F.array_except("tokens", "own")) == 0)
               .select(F.col("url").alias("blocked_url")).distinct())
    parts = pages.select(F.struct("*").alias("page"), F.col(url).alias("own_url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("w", written_rule(rules, F.col("host"), F.col("path"))).join(blocked, F.col("own_url") == F.col("blocked_url"), "left")
    return judged.select("page.*", "host", "path", F.col("w.rule").alias("rule"), F.coalesce(
        "w.verdict", F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow")).alias("verdict"))
