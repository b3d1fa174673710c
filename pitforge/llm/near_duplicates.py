"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of word shingles. Documents with equal sets form one class, and only classes are compared. Each
class has a signature of minima; every tree of the forest sorts all signatures from another position on. Similar sets
share long prefixes in some tree, so neighbours there are candidates. How deep they agree follows from how dense their
region is: in a crowded region the neighbours are those with the longest common prefixes. Candidates are then confirmed
on the full sets, best ones first; a pair that is connected already needs no check.

Neighbours alone miss an original whose many copies resemble it but not each other. So in each region, which is all sets
that begin alike in a tree, the sets are first compared with the one in its middle: the signature bits that most of them
have are those of the original. What is still not connected then is searched for in full. The sets of such a region are
dealt to blocks of bounded size, and every two that are apart meet in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitforge.llm import text
from pitforge.llm.components import components
from pitforge.session import stored

WIDTH = 5
SIMILARITY = 80  # per cent
TREES = 20
STEP = 4
HASHES = TREES * STEP
#: Hashes of a tree's sort key, hashes that candidates share at least, and neighbours that a class looks at.
LENGTH, DEPTH, AHEAD = 16, 4, 2
#: Partners of each class that are checked first.
FIRST = 2
#: Sets of a region that one task compares with as many others.
BLOCK = 1000
_FACTORS = text.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    ASCII letters count without case. A text with fewer words than ``width`` has all of them as one shingle.
    """
    found = text.words([x.lower() for x in texts])
    prefix, counts = text.prefix_hashes(found.hashes()), np.diff(found.first)
    each = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), each)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + found.first[:-1][owner]
    hashes = text.span_hashes(prefix, starts, np.minimum(starts + width, found.first[1:][owner]))
    order = np.lexsort((hashes, owner)) if len(texts) > 1 else np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each whole set, and its signature of two bytes per hash; no set may be empty."""
    whole = text.mix(np.add.reduceat(text.mix(hashes), first[:-1]) + np.diff(first).astype(np.uint64))
    out = np.empty((len(first) - 1, HASHES), ">u2")
    for i, factor in enumerate(_FACTORS):
        out[:, i] = text.mix(np.minimum.reduceat(hashes * factor, first[:-1])) >> np.uint64(48)
    return whole.view(np.int64), out


def described(docs: DataFrame, width: int, key: str) -> DataFrame:
    """key, n_shingles, set (its number) and signature of every document; the last two are null for empty sets."""
    rows = text.in_small_batches(docs).select(F.col(key).alias("key"), "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text.chunks(batch):
                hashes, first = shingles(text.encoded(part["text"]), width)
                n = np.diff(first)
                out = pd.DataFrame({"key": part["key"].to_numpy(), "n_shingles": n, "set": pd.array([None] * len(n), "Int64"), "signature": None})
                if n.any():
                    whole, minima = signatures(hashes, np.append(first[:-1][n > 0], first[-1]))
                    out.loc[n > 0, "set"] = whole
                    out.loc[n > 0, "signature"] = pd.Series([x.tobytes() for x in minima], out.index[n > 0])
                yield out

    return rows.mapInPandas(run, f"key {rows.schema['key'].dataType.simpleString()}, n_shingles long, set long, signature binary")


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs a < b of sets that are neighbours in some tree, with the sum of their common prefix lengths."""
    places = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.cast("int").alias("tree"), F.substring(F.concat("signature", "signature"), t * (2 * STEP) + 1, F.lit(2 * LENGTH)).alias("place"))))
    rows = classes.select("set", places.alias("p")).select("p.tree", "p.place", "set")
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch])
            held = len(rows) - len(batch)
            sets, trees = rows["set"].to_numpy(np.int64), rows["tree"].to_numpy(np.int64)
            place = np.frombuffer(b"".join(rows["place"]), ">u2").reshape(-1, LENGTH)
            for d in range(1, AHEAD + 1):
                new = slice(max(held - d, 0), None)
                a, b = sets[:-d][new], sets[d:][new]
                depth = np.cumprod(place[:-d] == place[d:], axis=1).sum(axis=1)[new]
                near = (depth >= DEPTH) & (trees[:-d] == trees[d:])[new]
                yield pd.DataFrame({"a": np.minimum(a, b)[near], "b": np.maximum(a, b)[near], "depth": depth[near]})
            tail = rows.tail(AHEAD)

    ordered = rows.repartitionByRange(parts, "tree", "place", "set").sortWithinPartitions("tree", "place", "set")
    return ordered.mapInPandas(neighbours, "a long, b long, depth long").groupBy("a", "b").agg(F.sum("depth").alias("depth"))


def regions(classes: DataFrame) -> DataFrame:
    """region and set for each tree: sets in one region share the first DEPTH hashes there."""
    start = lambda t: F.substring(F.concat("signature", "signature"), t * (2 * STEP) + 1, F.lit(2 * DEPTH))
    each = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, start(t)))
    return classes.select("set", F.explode(each).alias("region"))


def links_between(component: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Pairs of components to join, so that no set that asks is left apart from a similar one.

    The sets whose shingles are most common ask first, as an original connects all its copies at once.
    """
    size = np.array([len(x) for x in sets])
    first = np.cumsum(size) - size
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.add.reduceat(times[number], first) / size
    now, out, marked = component.copy(), [], np.zeros(len(times), bool)
    for i in np.flatnonzero(asks)[np.argsort(-common[asks], kind="stable")]:
        if (now == now[0]).all():
            break
        own = number[first[i] : first[i] + size[i]]
        marked[own] = True
        both = np.add.reduceat(marked[number], first, dtype=np.int64)
        marked[own] = False
        near = np.unique(now[(now != now[i]) & (100 * both >= similarity * (size + size[i] - both))])
        out += [(now[i], x) for x in near]
        now[np.isin(now, near)] = now[i]
    return out


def with_components(members: DataFrame, reached: DataFrame) -> DataFrame:
    return members.join(reached.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))


def middle_pairs(members: DataFrame, reached: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of the set in the middle of a region with every other set there, and their components.

    Only regions with unconnected sets count, and each set only in the largest of them, so the pairs are fewer than the sets.
    """
    members = with_components(members, reached)
    open_ = members.groupBy("region").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    homes = members.join(open_.select("region", "n"), "region").groupBy("set", "component").agg(F.max(F.struct("n", "region")).alias("home"))
    rows = stored(homes.join(classes.select("set", "signature"), "set").select("home.region", "set", "component", "signature"))

    def count_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [(region, len(own), np.unpackbits(np.frombuffer(b"".join(own), np.uint8).reshape(len(own), -1), axis=1).sum(axis=0, dtype=np.int64).tobytes())
                    for region, own in batch.groupby("region")["signature"]]
            yield pd.DataFrame(each, columns=["region", "n", "bits"])

    def majority(parts: pd.DataFrame) -> pd.DataFrame:
        bits = np.frombuffer(b"".join(parts["bits"]), np.int64).reshape(len(parts), -1).sum(axis=0)
        return pd.DataFrame({"region": parts["region"][:1], "middle": [np.packbits(2 * bits > parts["n"].sum()).tobytes()]})

    @F.pandas_udf("int")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (left, right))
        return pd.Series((a == b).sum(axis=1))

    middles = rows.mapInPandas(count_bits, "region long, n long, bits binary").groupBy("region").applyInPandas(majority, "region long, middle binary")
    nearest = rows.join(middles, "region").groupBy("region").agg(F.max(F.struct(alike("signature", "middle").alias("alike"), "set", "component")).alias("best"))
    return (rows.join(nearest, "region").select(F.col("best.set").alias("a"), F.col("set").alias("b"), F.col("best.component").alias("in_a"),
                                                F.col("component").alias("in_b")).where("in_a <> in_b"))


def links_in_regions(members: DataFrame, reached: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the components of similar sets that share a region and are not connected yet.

    In each region all sets outside its largest component ask, and each meets every other set in some block. Regions
    with the same sets count once.
    """
    members = with_components(members, reached)
    found = members.groupBy("region", "component").agg(F.count("*").alias("n"), F.bit_xor("set").alias("all"))
    found = (found.groupBy("region").agg(F.sum("n").alias("n"), F.bit_xor("all").alias("all"), F.max(F.struct("n", "component")).alias("main"))
             .where("main.n < n").dropDuplicates(["n", "all"]))
    blocks = lambda n: F.ceil(n / BLOCK).cast("long")
    found = found.select("region", F.col("main.component").alias("main"), blocks(F.col("n")).alias("held"), blocks(F.col("n") - F.col("main.n")).alias("asking"))
    rows = members.join(found, "region").withColumn("asks", F.col("component") != F.col("main"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("set", F.lit(n)), F.col(n))
    dealt = (rows.select("region", every("asking").alias("i"), own("held").alias("j"), "set", "component", F.lit(False).alias("asks"))
             .union(rows.where("asks").select("region", own("asking").alias("i"), every("held").alias("j"), "set", "component", "asks")))
    dealt = dealt.groupBy("region", "i", "j", "set", "component").agg(F.max("asks").alias("asks"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(x, np.uint64) for x in block["hashes"]]
        links = links_between(block["component"].to_numpy(), block["asks"].to_numpy(bool), held, similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return dealt.join(sets, "set").groupBy("region", "i", "j").applyInPandas(compare, "a long, b long")


def connected(reached: DataFrame, links: DataFrame) -> DataFrame:
    """node and component after links (a, b) between components; a node without any yet is its own."""
    joined = components(links)
    alone = joined.select("node", F.col("node").alias("component")).union(reached)
    return (alone.join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
            .groupBy("node").agg(F.min(F.coalesce("whole", "component")).alias("component")))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if 100 * min(len(x), len(y)) < similarity * max(len(x), len(y)):
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= similarity * (len(x) + len(y) - both)

        return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    first, second = (sets.select(F.col("set").alias(x), F.col("hashes").alias(f"of_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").where(similar("of_a", "of_b")).select(pairs.columns)


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """set and its sorted hashes for the documents (key, set) wanted."""

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles([x], width)[0].tobytes() for x in text.encoded(texts)])

    @F.pandas_udf("long")
    def number(sets: pd.Series) -> pd.Series:
        each = (np.frombuffer(x, np.uint64) for x in sets)
        return pd.Series([int(text.mix(np.array([text.mix(x).sum() + np.uint64(len(x))])).view(np.int64)[0]) for x in each])

    found = docs.join(wanted, "key").select("set", hashes("text").alias("hashes"))
    return found.where(F.col("set") == number("hashes")).dropDuplicates(["set"])


def group(docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """key, n_shingles, component_id (the smallest key linked to it, over any number of links) and kept.

    Documents are linked if the sets of their shingles share ``similarity`` per cent of their union. A document without
    words is linked with none. Rows without a key have no component and are kept. Repeated rows each return.
    """
    rows = stored(described(docs, width, key))
    classes = (rows.where("set is not null and key is not null").groupBy("set")
               .agg(F.min("key").alias("key"), F.first("signature").alias("signature")))
    pairs = stored(candidates(classes))
    members = regions(classes)
    members = stored(members.join(members.groupBy("region").count().where("count > 1"), "region", "left_semi"))
    wanted = members.select("set").distinct()
    sets = stored(full_sets(docs.select(F.col(key).alias("key"), "text"), classes.join(wanted, "set").select("key", "set"), width))

    best = Window.partitionBy("node").orderBy(F.desc("depth"), "a", "b")
    ends = pairs.select("*", F.explode(F.array("a", "b")).alias("node"))
    leading = ends.withColumn("n", F.row_number().over(best)).where(F.col("n") <= FIRST).select("a", "b").distinct()
    reached = components(confirmed(leading, sets, similarity))
    side = lambda x: reached.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}"))
    apart = (pairs.join(leading, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
             .select("a", "b", F.coalesce("in_a", "a").alias("in_a"), F.coalesce("in_b", "b").alias("in_b")).where("in_a <> in_b"))
    between = lambda rows: confirmed(rows, sets, similarity).select(F.col("in_a").alias("a"), F.col("in_b").alias("b"))
    reached = stored(connected(reached, between(apart)))
    reached = stored(connected(reached, between(middle_pairs(members, reached, classes))))
    reached = connected(reached, links_in_regions(members, reached, sets, similarity))

    joined = classes.select("set", "key").join(reached.withColumnRenamed("node", "set"), "set")
    smallest = joined.groupBy("component").agg(F.min("key").alias("component_id"))
    named = classes.select("set", F.col("key").alias("own")).join(reached.withColumnRenamed("node", "set"), "set", "left").join(smallest, "component", "left")
    named = named.select("set", F.coalesce("component_id", "own").alias("component_id"))
    out = rows.select("key", "n_shingles", "set").join(named, "set", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                      F.col("key").eqNullSafe(component).alias("kept"))


def deduplicated(docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """One document of each group, the one with the smallest key. Rows without a key stay.

    Of several rows with that key the one with the smallest text stays, so a rerun keeps the same.
    """
    kept = group(docs, width, similarity, key).where("kept").where(F.col(key).isNotNull()).select(key).distinct()
    one = docs.join(kept, key, "left_semi").groupBy(key).agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return one.select("row.*").unionByName(docs.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return group(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
