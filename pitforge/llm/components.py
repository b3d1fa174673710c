"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitforge.session import stored

#: Links that one task joins at once, some 100 bytes each.
AT_ONCE = 2_000_000


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) and the smallest node of its component."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of the links (a, b).

    Up to AT_ONCE distinct links are joined by one task. More turn into stars in alternating steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The number of steps grows with the logarithm of the longest path. Each step is stored, so
    the plan stays short. Links of a node with itself, repeated and null ones change nothing.
    """

    def kept(rows: DataFrame) -> tuple[DataFrame, dict]:
        """Stores the distinct links, with a summary that shows whether a step changed any."""
        seen = Observation()
        rows = rows.distinct().observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
        return stored(rows), seen.get

    stars, now = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    if now["n"] <= AT_ONCE:
        def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if parts := list(batches):
                links = pd.concat(parts)
                yield pd.DataFrame(dict(zip(("node", "component"), joined(links["a"].to_numpy(), links["b"].to_numpy()), strict=True)))

        return stored(stars.coalesce(1).mapInPandas(join, "node long, component long"))
    before = None
    while now != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        before, (stars, now) = now, kept(larger.join(least, "a").select(ends.alias("a"), F.col("least").alias("b")))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
