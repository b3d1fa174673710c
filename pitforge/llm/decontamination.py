"""Finds passages of a benchmark in training documents, by a full-text index over each shard of documents.

A phrase is WIDTH consecutive words of an item, or all of an item with fewer. Every shard puts its words into a
Burrows-Wheeler transform in a wavelet tree. Backward search tells for all phrases at once where their occurrences lie
in the order of suffixes; stored positions of every RATE-th word, reached by stepping back through the text, tell where
they stand in the documents. Occurrences that touch or overlap are merged into one span.

A word is a run of ASCII digits, letters in either case and characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitforge.llm import text
from pitforge.llm.fm_index import Index
from pitforge.llm.suffix_array import suffix_array

WIDTH = 10
RATE = 16
#: Bytes of text in one shard; more only for a single text that is larger.
SHARD = 4_000_000
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK = 10_000_000
#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SPAN = "struct<start:long,end:long>"
FOUND = f"key long, text string, n_words long, n_hit long, spans array<{SPAN}>, items array<string>"


def plain_words(raw: list[bytes]) -> text.Words:
    return text.words([x.translate(PLAIN) for x in raw])


@dataclass
class Phrases:
    """Distinct phrases: symbols[end - size:end] are the words of one, as places in the sorted ``vocabulary``.

    Phrase i stands in the items items[first[i]:first[i + 1]], given by their place in ``ids``.
    """

    vocabulary: np.ndarray
    symbols: np.ndarray
    end: np.ndarray
    size: np.ndarray
    first: np.ndarray
    items: np.ndarray
    ids: list[str | None]


def phrases_of(ids: list[str | None], texts: list[str | None]) -> Phrases:
    found = plain_words(text.encoded(texts))
    vocabulary, symbols = np.unique(found.hashes(), return_inverse=True)
    item, size = found.owner(), np.diff(found.first)
    end = np.arange(1, len(symbols) + 1)
    long_ = end - found.first[item] >= np.minimum(WIDTH, size[item])
    end, item = end[long_], item[long_]
    size = np.minimum(WIDTH, size[item])
    name = text.span_hashes(text.prefix_hashes(symbols), end - size, end) + size.astype(np.uint64)
    order = np.lexsort((item, name))
    new = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]])) if len(order) else order
    lead = order[new]
    return Phrases(vocabulary, symbols, end[lead], size[lead], np.append(new, len(order)), item[order], ids)


class Locator(Index):
    """An index that also tells where patterns stand."""

    def __init__(self, t: np.ndarray):
        order = suffix_array(t)
        super().__init__(t, order)
        known = order % RATE == 0
        self.known, self.nth, self.at = known, np.cumsum(known) - 1, order[known]

    def ranges(self, symbols: np.ndarray, end: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the sorted suffixes that start with symbols[end - size:end], for each pair; empty if there is none."""
        last = symbols[end - 1]
        low, high = self.smaller[last].copy(), self.smaller[last + 1].copy()
        open_ = np.arange(len(end))
        for n in range(2, int(size.max(initial=0)) + 1):
            open_ = open_[(size[open_] >= n) & (high[open_] > low[open_])]
            low[open_], high[open_] = self.extend(symbols[end[open_] - n], low[open_], high[open_])
        return low, high

    def before(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        at, symbol = rows, np.zeros(len(rows), np.int64)
        for bit, rank, zeros in self.levels:
            ones = rank[at]
            is_one = rank[at + 1] > ones
            symbol |= is_one.astype(np.int64) << bit
            at = np.where(is_one, zeros + ones, at - ones)
        return at + self.smaller[symbol] - self.base[symbol]

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        out, rows, open_ = np.zeros(len(rows), np.int64), rows.copy(), np.arange(len(rows))
        for steps in range(RATE):
            here = self.known[rows]
            out[open_[here]] = self.at[self.nth[rows[here]]] + steps
            open_, rows = open_[~here], self.before(rows[~here])
        return out


def occurrences(found: text.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in the texts.

    Words that no item has, and stretches between them shorter than the shortest phrase, only part the others in the index.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = found.hashes()
    if not len(phrases.end) or not len(hashes):
        return none
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    shared = phrases.vocabulary[symbol] == hashes
    edge = np.zeros(len(hashes) + 1, bool)
    edge[found.first] = True  # a text ends here
    edge[:-1] |= ~shared
    edge[1:] |= ~shared
    cut = np.flatnonzero(edge)
    used = np.repeat(np.diff(cut) >= phrases.size.min(), np.diff(cut)) & shared
    at = np.flatnonzero(used)
    if not len(at):
        return none
    parted = np.cumsum(edge)[at]
    place = np.arange(len(at)) + np.cumsum(np.diff(parted, prepend=parted[0]) > 0)
    present, own = np.unique(symbol[at], return_inverse=True)
    t = np.ones(place[-1] + 2, np.int64)
    t[place], t[-1] = own + 2, 0
    known = np.full(len(phrases.vocabulary), -1)
    known[present] = np.arange(len(present)) + 2
    symbols = known[phrases.symbols]
    absent = np.concatenate([[0], np.cumsum(symbols < 0)])
    asked = np.flatnonzero(absent[phrases.end] == absent[phrases.end - phrases.size])
    if not len(asked):
        return none
    index = Locator(t)
    low, high = index.ranges(symbols, phrases.end[asked], phrases.size[asked])
    times = np.maximum(high - low, 0)
    rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    origin = np.zeros(len(t), np.int64)
    origin[place] = at
    return origin[index.places(rows)], np.repeat(asked, times)


def merged(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def search(raw: list[bytes], phrases: Phrases) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    """Number of words, merged spans of hit words and sorted ids of the items found, for each text."""
    found = plain_words(raw)
    start, phrase = occurrences(found, phrases)
    cover = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + phrases.size[phrase], -1)
    hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
    own = np.zeros(len(hit), bool)
    own[found.first] = True  # spans end with their text
    begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | own[:-2]))
    end = np.flatnonzero(hit[1:-1] & (~hit[2:] | own[1:-1])) + 1
    owner = np.searchsorted(found.first, begin, "right") - 1
    spans: list[list[dict]] = [[] for _ in raw]
    for t, a, b in zip(owner.tolist(), (begin - found.first[owner]).tolist(), (end - found.first[owner]).tolist(), strict=True):
        spans[t].append({"start": a, "end": b})
    items: list[list[str]] = [[] for _ in raw]
    pairs = np.stack([np.searchsorted(found.first, start, "right") - 1, phrase])
    for t, p in np.unique(pairs, axis=1).T.tolist() if len(start) else []:
        items[t] += [phrases.ids[i] for i in phrases.items[phrases.first[p] : phrases.first[p + 1]]]
    return np.diff(found.first), spans, [sorted({i for i in x if i is not None}) for x in items]


def blocks(benchmark: DataFrame, item: str, most: int) -> Iterator[Phrases]:
    """The benchmark's phrases, from whole items with about ``most`` characters at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= most:
            yield phrases_of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield phrases_of(ids, texts)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", most: int = BLOCK) -> DataFrame:
    """key, text, n_words, n_hit, spans and items of every document.

    ``spans`` are the stretches of words (numbered from 0, end exclusive) that lie in an occurrence of a phrase, ``n_hit``
    is the number of their words, and ``items`` are the sorted ids, as strings, of the items that have such a phrase. An
    item without an id marks words but isn't listed; items that share an id count as one. Null texts have no words.
    Repeated rows count each time. Keys are whole numbers or null. Words are compared by 64-bit hashes.

    The benchmark goes to the tasks in blocks of about ``most`` characters. One block holds a usual benchmark; each
    further one takes another pass over the documents, so memory stays bounded.
    """
    found = text.in_small_batches(docs).select(
        F.col(key).cast("long").alias("key"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(f"array<{SPAN}>").alias("spans"), F.array().cast("array<string>").alias("items"))

    def one_pass(sent) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
                size = np.cumsum([0, *map(len, raw)])
                cuts = np.append(np.flatnonzero(np.diff(size[:-1] // SHARD, prepend=-1)), len(raw))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    n_words, spans, items = search(raw[a:b], sent.value)
                    old = batch.slice(a, b - a)
                    spans = [merged(s + t) if s and t else s or t for s, t in zip(old.column("spans").to_pylist(), spans, strict=True)]
                    items = [sorted({*s, *t}) if s and t else s or t for s, t in zip(old.column("items").to_pylist(), items, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [old.column("key"), old.column("text"), pa.array(n_words, pa.int64()),
                         pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()),
                         pa.array(spans, old.schema.field("spans").type), pa.array(items, old.schema.field("items").type)],
                        names=["key", "text", "n_words", "n_hit", "spans", "items"])
                text.release_memory()

        return found.mapInArrow(run, FOUND)

    for phrases in [*blocks(benchmark, item, most)] or [phrases_of([], [])]:
        found = one_pass(docs.sparkSession.sparkContext.broadcast(phrases))
    return found.withColumnRenamed("key", key)


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the stretches from the first to the last word of its spans."""
    out = []
    for whole, cut in zip(texts, spans, strict=True):
        if cut is not None and len(cut):
            raw = text.encoded([whole])[0]
            found, kept, at = plain_words([raw]), [], 0
            for s in cut:  # the words stand one byte further in ``found`` than in the text
                kept.append(raw[at : found.starts[s["start"]] - 1])
                at = int(found.ends[s["end"] - 1]) - 1
            whole = b"".join([*kept, raw[at:]]).decode("utf-8", "replace")
        out.append(whole)
    return pd.Series(out, dtype=object)


def document_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words these cover, and from which items."""
    found = find_benchmark(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
