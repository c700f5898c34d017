"""Judge documents by weak supervision: rules vote on quality, and their accuracies are learnt.

Each rule votes for poor or for good, or abstains. No single vote rejects a
document. Expectation-maximisation estimates from all documents how often each
rule votes on good and on poor texts, without any labels, and a text
is judged by the probability that it is good given all votes. Everything is
DataFrame expressions; only sums over vote patterns, of which there is a fixed
number, reach the model.
"""

from __future__ import annotations

from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import ratios, with_statistics
from tessera.session import stored

#: Statistic, from, below, vote. Outside these bounds the rule abstains.
RULES = {
    "symbols": ("symbol_share", 0.05, inf, "poor"),
    "repeated_lines": ("dup_line_share", 0.4, inf, "poor"),
    "repeated_phrases": ("repeat_share", 0.45, inf, "poor"),
    "capitals": ("upper_share", 0.3, inf, "poor"),
    "exclamations": ("exclaim_share", 0.3, inf, "poor"),
    "digits": ("digit_share", 0.3, inf, "poor"),
    "long_words": ("word_length", 15.0, inf, "poor"),
    "punctuation": ("stop_share", 0.05, 0.25, "good"),
    "vocabulary": ("distinct_share", 0.5, inf, "good"),
}


def votes() -> list[Column]:
    """Whether each rule votes. Needs the columns of ``with_statistics``."""
    share = ratios()
    return [((share[s] >= low) & (share[s] < high)).alias(rule) for rule, (s, low, high, _) in RULES.items()]


def _log_odds(model: dict) -> Column:
    """Log odds that a document is good, given which rules vote and which abstain."""
    odds = F.lit(log(model["good"] / (1 - model["good"])))
    for rule in RULES:
        odds += F.when(F.col(rule), log(model[rule, 1] / model[rule, 0])).otherwise(
            log((1 - model[rule, 1]) / (1 - model[rule, 0])))
    return odds


def probability(model: dict) -> Column:
    return 1 / (1 + F.exp(-_log_odds(model)))


def learn_votes(patterns: DataFrame, *, rounds: int = 20, doubt: float = 0.005) -> dict:
    """Estimate the share of good documents and how often each rule votes on good and on poor ones.

    ``patterns`` has a column for each rule and ``n``, the number of documents
    with these votes. The first guess is that a vote for poor is right. ``doubt``
    is the least chance of a vote, and of none, on either kind of text, so a rule
    that hardly ever speaks can't decide alone. An empty table leaves all rules without a say.
    """
    against = sum((F.col(r).cast("int") for r, rule in RULES.items() if rule[3] == "poor"), F.lit(0))
    guess = F.when(against > 0, 0.05).otherwise(0.95)
    model = {}
    for _ in range(rounds):
        weight = {1: F.col("n") * F.col("p"), 0: F.col("n") * (1 - F.col("p"))}
        sums = patterns.withColumn("p", guess).agg(
            *[F.sum(w).alias(f"{side}") for side, w in weight.items()],
            *[F.sum(F.when(F.col(r), w).otherwise(0.0)).alias(f"{r}_{side}") for r in RULES for side, w in weight.items()]).first()
        size = {side: float(sums[f"{side}"] or 0) for side in weight}
        model = {"good": (size[1] + 1) / (size[0] + size[1] + 2)}
        for r in RULES:
            for side in weight:
                share = float(sums[f"{r}_{side}"] or 0) / size[side] if size[side] else 0.5
                model[r, side] = min(1 - doubt, max(doubt, share))
        guess = probability(model)
    return model


def judge_quality(docs: DataFrame, *, text: str = "text", keys: tuple[str, ...] = ("doc_id",), min_words: int = 50,
                  most_repeats: float = 0.5, least_probability: float = 0.5) -> DataFrame:
    """``keys``, the text statistics, ``base_failed``, ``good_probability`` and ``kept`` of each document.

    A document fails outright with fewer than ``min_words`` words, or if more
    than the share ``most_repeats`` of its words stand in repeated three-word
    runs. The others are kept if they are good with at least
    ``least_probability``. Null and empty texts have no words and fail. Rows are
    judged one by one; repeated rows get equal results.
    """
    own = [F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]
    found = stored(with_statistics(docs, text, *own).select("*", *votes()), "quality")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    model = learn_votes(found.where(~failed).groupBy(*RULES).agg(F.count("*").alias("n")).transform(lambda x: stored(x, "votes")))
    judged = found.select("*", failed.alias("base_failed"), probability(model).alias("good_probability")).drop(*RULES)
    kept = ~F.col("base_failed") & (F.col("good_probability") >= least_probability)
    return judged.withColumn("kept", kept).withColumnsRenamed({f"key_{i}": k for i, k in enumerate(keys)})
