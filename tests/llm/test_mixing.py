"""Fitted rates reach the targets, stay at zero or above and keep what they can."""

import numpy as np
import pytest

from pitforge.llm import mixing


def direct_rates(tokens, soft, want):
    """Smallest change of rates from 1, weighted by tokens, that meets the totals, by adding rates below zero to the fixed ones."""
    free = np.ones(len(tokens), bool)
    while True:
        part = soft[free]
        pull = np.linalg.solve((tokens[free, None] * part).T @ part, (tokens[free, None] * part).sum(axis=0) - want)
        rates = np.where(free, 1 - soft @ pull, 0)
        if (rates >= 0).all():
            return rates
        free &= rates > 0


@pytest.mark.parametrize("targets", [(0.6, 0.3, 0.1), (0.2, 0.1, 0.7), (0.97, 0.02, 0.01)])
def test_rates_reach_the_targets(spark, targets):
    order = np.random.default_rng(3)
    soft = order.dirichlet([0.3, 0.2, 0.02], 3000)
    tokens = order.lognormal(4, size=3000).astype(int)
    docs = spark.createDataFrame([(i, int(n), *map(float, p)) for i, (n, p) in enumerate(zip(tokens, soft))],
                                 "doc_id long, tokens long, clean double, poor double, toxic double").repartition(2)
    wanted = dict(zip(("clean", "poor", "toxic"), targets))
    mixed = docs.withColumn("rate", mixing.fit(docs, wanted))
    found = {r["domain"]: r for r in mixing.shares(mixed, wanted).collect()}
    assert all(abs(found[d]["achieved"] - t) < 0.005 and found[d]["target"] == t for d, t in wanted.items())
    have = (tokens[:, None] * soft).sum(axis=0)
    want = np.array(targets) * mixing.GROWTH * (have / targets).min()
    rates = np.array([r["rate"] for r in mixed.orderBy("doc_id").collect()])
    assert (rates >= 0).all() and np.average(np.abs(rates - direct_rates(tokens, soft, want)), weights=tokens) < 0.02


def test_odd_rows(spark):
    texts = ["fine words of a good text number " + "abcde"[i % 5] * (i % 7 + 1) for i in range(300)]
    texts = [x if i % 4 else x + " nasty" for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (7, ""), (7, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    out = mixing.mix(docs, labels).toPandas()
    assert len(out) == 303 and out.rate.notna().all() and (out["copies"] >= 0).all()
    empty = docs.limit(0)
    assert mixing.mix(empty, labels).count() == 0
