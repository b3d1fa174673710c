"""Sampling rates that bring a corpus to target weights of its domains, when a document's domain is only guessed.

A classifier learned from a labelled table gives each document a posterior over the domains. A document's tokens count
towards every domain by that posterior. Projected gradient steps then fit a rate of at least zero per document, so
that the expected tokens of each domain match its target, with rates as even as that allows.

In the inner product that weighs documents by their tokens, a gradient step changes a rate by the document's posterior
times the domains' residuals. The state of the fit is thus the short list of residuals, and each pass over the
documents is one sum. Nothing per document leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import quality_classifier as classifier
from pitforge.llm import text
from pitforge.session import stored

#: Target share of the tokens of each domain.
TARGETS = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}
#: Tokens in the mix of the domain that is scarcest for its target, by its tokens now. At 1 or more its documents all stay.
GROWTH = 1.05
STEPS = 100
#: Share of the mix by which a domain may miss its target when the fit ends.
TOLERANCE = 1e-3
#: Pull of the rates towards 1.
EVENNESS = 1e-4


def posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their token count and a probability for each domain of TARGETS.

    A text is toxic or not, and if not, clean or poor in quality. Tokens are words. Columns of these names are replaced.
    """
    models = docs.sparkSession.sparkContext.broadcast((
        classifier.train(docs, labels), classifier.train(docs, labels, "toxic", classifier.SINGLE_WORDS)))

    @F.pandas_udf("quality double, toxic double, tokens long")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([pd.DataFrame({
                "quality": classifier.scores(part["text"], models.value[0]),
                "toxic": classifier.scores(part["text"], models.value[1], classifier.SINGLE_WORDS),
                "tokens": [len(x.split()) for x in text.encoded(part["text"])]}) for part in text.chunks(batch.to_frame("text"))])

    good, toxic = F.col("found.quality"), F.col("found.toxic")
    kept = [F.col(f"row.{c}") for c in docs.columns if c not in ("tokens", "toxic", "poor", "clean")]
    return docs.select(F.struct("*").alias("row"), read("text").alias("found")).select(
        *kept, F.col("found.tokens").alias("tokens"), toxic.alias("toxic"), ((1 - toxic) * (1 - good)).alias("poor"), ((1 - toxic) * good).alias("clean"))


def rate(domains: list[str], steps: list[np.ndarray], ahead: float = 0.0) -> Column:
    """A document's rate after the gradient steps so far, from 1 on, or that rate moved ``ahead`` by its last change.

    A step holds the residual of each domain and how far the step after it looks ahead.
    """
    if not steps:
        return F.lit(1.0)
    values = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    pull = lambda step: sum((F.col(d) * step[k] for k, d in enumerate(domains)), F.lit(0.0))
    begin = F.struct(F.lit(1.0).alias("now"), F.lit(1.0).alias("from"), F.lit(1.0).alias("last"))

    def move(at: Column, step: Column) -> Column:
        now = F.greatest(F.lit(0.0), at["from"] - (pull(step) + EVENNESS * (at["from"] - 1)) / (1 + EVENNESS))
        return F.struct(now.alias("now"), (now + step[len(domains)] * (now - at["now"])).alias("from"), at["now"].alias("last"))

    return F.aggregate(values, begin, move, lambda at: at["now"] + ahead * (at["now"] - at["last"]))


def fit(rows: DataFrame, targets: Mapping[str, float] = TARGETS, most: int = STEPS) -> Column:
    """Fits the rates over rows with ``tokens`` and one probability column per domain.

    The domain that is scarcest for its target sets the size of the mix: its tokens grow by GROWTH, and the others follow
    in proportion. So every target is met that documents can make up at all, if need be by a small mix.

    A domain without any tokens is left out, as no rate could fill it. Without tokens at all every rate is 1.
    """
    domains = list(targets)

    def totals(*rates: Column) -> np.ndarray:
        found = rows.agg(*(F.sum(F.col("tokens") * F.col(d) * r) for r in rates for d in domains)).first()
        return np.array([x or 0.0 for x in found], float).reshape(len(rates), -1)

    have = totals(F.lit(1.0))[0]
    if not have.sum():
        return F.lit(1.0)
    present = have > 0
    want = np.array([targets[d] for d in domains]) * present
    asked = want > 0
    want = want * GROWTH * (have[asked] / want[asked]).min() if asked.any() else want
    steps: list[np.ndarray] = []
    mixed = seen = have
    speed = 1.0
    while len(steps) < most and np.abs(mixed - want).max() > TOLERANCE * want.sum():
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, speed = (speed - 1) / faster, faster  # Nesterov's weights
        steps.append(np.append(np.where(present, (seen - want) / np.where(present, have, 1), 0.0), ahead))
        before, (mixed, seen) = mixed, totals(rate(domains, steps), rate(domains, steps, ahead))
        if np.abs(mixed - before).max() < TOLERANCE / 100 * want.sum():
            break
    return rate(domains, steps)


def shares(mixed: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """domain, target, before and achieved: shares of the expected tokens of rows with a rate, before and in the mix."""
    each = F.explode(F.array(*(F.struct(F.lit(d).alias("domain"), F.lit(float(t)).alias("target"), (F.col("tokens") * F.col(d)).alias("tokens"))
                               for d, t in targets.items())))
    sums = mixed.select("rate", each.alias("d")).groupBy("d.domain", "d.target").agg(F.sum("d.tokens").alias("before"), F.sum(F.col("d.tokens") * F.col("rate")).alias("achieved"))
    total = sums.agg(F.sum("before"), F.sum("achieved")).first()
    return sums.select("domain", "target", *(F.try_divide(F.col(c), F.lit(t or 0.0)).alias(c) for c, t in zip(("before", "achieved"), total, strict=True)))


def copies(key: str, rates: Column) -> Column:
    """Whole number of copies with the rate as its mean; the same for the same key on every run."""
    return F.floor(rates + F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1_000_000)) / 1_000_000.0).cast("int")


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Per document: doc_id, tokens, domain posteriors, rate and copies. Repeated rows each count and return."""
    rows = stored(posteriors(docs.select("doc_id", "text"), labels).select("doc_id", "tokens", *targets))
    return rows.withColumn("rate", fit(rows, targets)).withColumn("copies", copies("doc_id", F.col("rate")))


def resampled(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """The documents in the mix: each row as often as its number of copies says, with its columns as they came."""
    rows = posteriors(docs.select(F.struct("*").alias("_row"), "doc_id", "text"), labels)
    rates = fit(stored(rows.select("tokens", *targets)), targets)
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), copies("doc_id", rates)))).select("_row.*")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Domain posteriors and sampling rate of every document for the target weights."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
