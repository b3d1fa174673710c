"""Quality rules per document, and per host with rates shrunk towards what is usual for a host.

A host's own failure rate says little when it has few documents. So the rates of all hosts give a beta prior, by the
method of moments, and each host is judged by the mean of its posterior. One page does not condemn a new host, while
a large host stands on its own record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import text
from pitforge.session import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
MOST_SYMBOLS = 10  # per cent of the characters in words
MOST_DUPLICATE_LINES = 5
#: A host is rejected when more than this share of its documents is expected to fail.
MOST_FAILURES = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _repeated_words(found: text.Words) -> np.ndarray:
    """Words of each text that lie in a window which the same text has twice or more."""
    owner = found.owner()
    windows = text.window_hashes(found.hashes(), WINDOW)
    starts = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    keys = text.mix(windows[starts] + owner[starts].astype(np.uint64) * np.uint64(text.BASE))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[times[which] > 1]
    cover = np.zeros(len(owner) + 1, np.int64)
    cover[twice] += 1
    cover[twice + WINDOW] -= 1
    inside = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    return np.diff(inside[found.first])


def _duplicate_lines(raw: bytes) -> int:
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def measure(texts: pd.Series) -> pd.DataFrame:
    """The measures of each text; a null or empty text has zeros."""
    raw = text.encoded(texts)
    found = text.words(raw)
    bounds = np.cumsum([0, *(len(x) + 1 for x in raw)])
    chars = np.concatenate([[0], np.cumsum(~(text._SPACE | _CONTINUES)[found.raw])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[found.raw])])
    return pd.DataFrame({
        "n_words": np.diff(found.first),
        "word_chars": np.diff(chars[bounds]),
        "n_symbols": np.diff(symbols[bounds]),
        "n_dup_lines": [_duplicate_lines(x) for x in raw],
        "n_repeat_words": _repeated_words(found),
    }, index=texts.index)


def measured(docs: DataFrame, key: str = "doc_id", host: str = "source") -> DataFrame:
    """Key, host and measures of every document."""
    rows = text.in_small_batches(docs).select(F.col(key).alias("key"), F.col(host).alias("host"), "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text.chunks(batch):
                yield pd.concat([part[["key", "host"]], measure(part["text"])], axis=1)

    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    return rows.mapInPandas(run, f"key {kinds['key']}, host {kinds['host']}, {MEASURES}")


def base_failed() -> Column:
    """Too few words, or too many of them in passages that the text repeats."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def failed() -> Column:
    """Any rule: the base rules, too many symbols, or too many repeated lines."""
    return (base_failed() | (100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"))
            | (F.col("n_dup_lines") > MOST_DUPLICATE_LINES))


def host_rates(measures: DataFrame) -> DataFrame:
    """host, host_documents, host_failures and host_rate, the posterior mean of its failure rate.

    The prior's mean is the rate over all documents; its weight follows from how far the hosts' rates spread beyond
    what chance gives for their sizes. Hosts that differ by chance alone all get the overall rate. Documents without
    a host form no host.
    """
    hosts = (measures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("host_documents"), F.sum(failed().cast("long")).alias("host_failures")))
    n, rate = F.col("host_documents"), F.col("host_failures") / F.col("host_documents")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("host_documents").alias("n"),
                      F.sum("host_failures").alias("f"), F.sum(n * rate * rate).alias("squares"),
                      F.sum(n.cast("double") * n).alias("sizes")).first()
    mean = (total["f"] or 0) / max(total["n"] or 0, 1)
    chance, weight = mean * (1 - mean), 1e9
    if total["hosts"] > 1 and chance > 0:
        between = (total["squares"] - total["n"] * mean**2 - (total["hosts"] - 1) * chance)
        between /= total["n"] - total["sizes"] / total["n"]
        weight = min(max(chance / between - 1, 1e-3), 1e9) if between > 0 else 1e9
    return hosts.withColumn("host_rate", (F.col("host_failures") + F.lit(mean * weight)) / (n + F.lit(weight)))


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source") -> DataFrame:
    """One row per document: key, host, measures, base_failed, host_rate and kept.

    A document is kept if it passes the base rules and its host is not rejected. Without a host it is judged by its
    own text alone (host_rate null). Empty and null texts have no words, so they fail. Repeated rows each count and
    each return.
    """
    rows = stored(measured(docs, key, host))
    judged = rows.join(host_rates(rows).select("host", "host_rate"), "host", "left")
    return judged.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= MOST_FAILURES))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; its source counts as its host."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("host").alias("source"), "host_rate")
