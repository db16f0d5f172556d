"""Document rates that bring the domains of a corpus to target shares of its words.

A classifier fitted on labelled documents gives each document's probability
for each domain.  Rates (how often a document is used) are then fitted so
that the expected number of words of each domain meets its target.
Everything runs as DataFrame expressions; only numbers per domain reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import store

TRAINING_TEXTS = 2000
FEATURES = 2000
LEAST_SURPRISE = 3.5
MOST_STEPS = 40
STEP = 1.5


def text_words(text: str) -> Column:
    """Lower-case runs of characters between blanks and line ends."""
    return F.filter(F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " "), lambda w: w != "")


def domain_sizes(labelled: DataFrame, domains: list[str]) -> dict[str, int]:
    """Number of labelled rows of each domain."""
    found = {r["domain"]: r["count"] for r in labelled.where(F.col("domain").isin(domains)).groupBy("domain").count().collect()}
    return {d: found.get(d, 0) for d in domains}


def word_weights(docs: DataFrame, labelled: DataFrame, sizes: dict[str, int], texts: int = TRAINING_TEXTS,
                 features: int = FEATURES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``logs``, an array of its log-likelihoods, one for each domain.

    Fitted on about ``texts`` labelled documents of each domain, those with
    the smallest hash values of their ids.  Only words that some domain has
    clearly more or less often than chance tells are kept, at most ``features``.
    """
    shares = {d: min(1.0, texts / n) for d, n in sizes.items() if n}
    share = F.coalesce(*[F.when(F.col("domain") == d, F.lit(s)) for d, s in shares.items()], F.lit(0.0))
    chosen = labelled.select(F.col(doc_id).alias("id"), "domain").where(F.xxhash64("id") / 2.0**64 + 0.5 <= share).distinct()
    # At most about ``texts`` ids of each domain, so small enough to broadcast.
    found = (docs.select(F.col(doc_id).alias("id"), F.array_distinct(text_words(text)).alias("words"))
             .join(F.broadcast(chosen), "id").select("domain", F.explode("words").alias("word")))
    seen = [F.col(f"_{i}") for i in range(len(sizes))]
    trained = [min(texts, n) for n in sizes.values()]
    by_chance = [sum(seen) * (n / max(1, sum(trained))) for n in trained]
    surprise = F.greatest(*[F.abs(s - e) / F.sqrt(e + 0.5) for s, e in zip(seen, by_chance)], F.lit(0.0))
    return (found.groupBy("word").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"_{i}") for i, d in enumerate(sizes)])
            .select("word", F.array(*[F.log((s + 0.5) / (n + 1.0)) for s, n in zip(seen, trained)]).alias("logs"), surprise.alias("surprise"))
            .where(F.col("surprise") >= LEAST_SURPRISE).orderBy(F.desc("surprise"), "word").limit(features).drop("surprise"))


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], doc_id: str = "doc_id", text: str = "text",
               **training) -> DataFrame:
    """``doc_id``, ``n_words`` and ``posterior`` (an array in the order of ``domains``), one row per id.

    Each different word of a text counts once.  A document without known
    words gets the shares of the labelled documents.
    """
    sizes = domain_sizes(labelled, domains)
    weights = store(word_weights(docs, labelled, sizes, doc_id=doc_id, text=text, **training), "word-weights")
    exploded = docs.select(F.col(doc_id).alias("doc_id"), text_words(text).alias("words")).select(
        "doc_id", F.coalesce(F.size("words"), F.lit(0)).alias("n_words"), F.explode_outer(F.array_distinct("words")).alias("word"))
    scored = (exploded.join(F.broadcast(weights), "word", "left").groupBy("doc_id")
              .agg(F.max("n_words").cast("bigint").alias("n_words"), *[F.sum(F.col("logs")[i]).alias(f"_{i}") for i in range(len(domains))]))
    total = sum(sizes.values()) + len(sizes)
    logs = [F.coalesce(f"_{i}", F.lit(0.0)) + math.log((n + 1) / total) for i, n in enumerate(sizes.values())]
    parts = [F.exp(x - F.array_max(F.array(*logs))) for x in logs]
    return scored.select("doc_id", "n_words", F.array(*[p / sum(parts) for p in parts]).alias("posterior"))


def fit_rates(members: DataFrame, targets: dict[str, float], most_steps: int = MOST_STEPS, tolerance: float = 0.003) -> DataFrame:
    """``members`` (see :func:`posteriors`) with ``rate`` of 0 or more.

    Projected gradient descent from rate 1: each step sums the expected
    words of each domain over all documents, and lowers the rates of the
    documents in domains above target, down to zero at most.  Residuals
    count relative to a domain's words, which makes any step shorter than 2
    safe.  Targets are shares of the corpus' words, scaled to sum to 1; they
    are met when no domain is off by more than ``tolerance`` of all words.
    Steps also end when they gain little, as documents that belong to
    several domains may not allow the targets.
    """
    shares = [max(0.0, v) / sum(targets.values()) for v in targets.values()]

    def totals(rate: Column) -> list[float]:
        words = [F.sum(rate * F.col("n_words") * F.col("posterior")[i]) for i in range(len(shares))]
        return [x or 0.0 for x in members.agg(*words).first()]

    rate = F.lit(1.0)
    now = natural = totals(rate)
    every, worst = math.fsum(natural), math.inf
    for _ in range(most_steps):
        over = [have - share * every for have, share in zip(now, shares)]
        before, worst = worst, max(map(abs, over))
        if worst <= tolerance * every or worst > 0.95 * before:
            break
        change = sum((F.col("posterior")[i] * (STEP * x / base) for i, (x, base) in enumerate(zip(over, natural)) if base), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - change)
        now = totals(rate)
    return members.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text",
        **training) -> DataFrame:
    """``doc_id``, ``n_words``, ``posterior``, ``rate`` and ``copies`` for each id of ``docs``.

    ``labelled`` has ``doc_id`` and ``domain``; ``targets`` gives each
    domain's share of all words.  ``copies`` is the rate as a whole number,
    rounded up or down by a hash of the id so that its expected value is the
    rate.  Rows that share an id count as one document with all their words
    known; a null id is an id of its own.  Without labelled documents every
    domain is equally likely.
    """
    members = store(posteriors(docs, labelled, [*targets], doc_id, text, **training), "members")
    chance = F.xxhash64(F.lit("copies"), "doc_id") / 2.0**64 + 0.5
    return fit_rates(members, targets).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def apply_mix(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as many times as ``copies`` says."""
    copies = mixed.select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return (docs.join(copies, docs[doc_id].eqNullSafe(F.col("_id"))).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))
