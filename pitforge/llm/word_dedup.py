"""Removes every passage of many words that stands anywhere else, by full-text indexes.

The pieces of documents that may share a passage meet in shards. Each shard indexes its pieces and streams them through
a backward search, which tells for each window of words whether the shard holds it more than once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import passages, text
from pitforge.llm.fm_index import Index

WIDTH = 35
GRAM = 8
CHUNK = 4_000_000


def repeated_windows(held: list[bytes], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each piece that stands in the pieces more than once; first > last for none."""
    found = text.words(held)
    numbers = np.unique(found.hashes(), return_inverse=True)[1] + 2
    size = np.diff(found.first)
    piece = np.repeat(np.arange(len(held)), size)
    at = np.arange(len(numbers)) + piece  # a separator follows each piece
    t = np.ones(len(numbers) + len(held) + 1, np.int64)
    t[at], t[-1] = numbers, 0
    offset = np.arange(len(numbers)) - found.first[piece]
    is_window = offset >= WIDTH - 1
    owner = np.zeros(len(t), np.int64)
    place = np.zeros(len(t), np.int64)
    owner[at], place[at] = piece, offset - WIDTH + 1
    twice = Index(t).repeated(t, at[is_window] + 1, WIDTH) - 1
    return passages.hull(owner[twice], place[twice], len(held))


SEARCH = passages.Search(passages.words_of, WIDTH, GRAM, True, CHUNK, repeated_windows)


def remove_repeated(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, n_words, n_removed and kept (the words left, joined by single spaces) of every document.

    Each word goes that lies in a window of WIDTH words whose sequence also starts anywhere else, in the same document
    or another. Windows are looked for in the texts as given, not in what is left of them. Null texts have no words.
    Repeated rows count as repeats. Keys are whole numbers or null. The documents must be stored.
    """

    def finish(keys: pd.Series, found: passages.Symbols, gone: np.ndarray) -> pd.DataFrame:
        starts, ends = found.starts[~gone], found.ends[~gone] + 1
        kept = passages.stretches(found.raw, starts, ends)
        size = ends - starts
        kept[np.cumsum(size) - 1] = ord(" ")
        kept, edges = kept.tobytes(), np.concatenate([[0], np.cumsum(size)])
        removed = passages.per_text(gone, found.first)
        at = edges[np.concatenate([[0], np.cumsum(~gone)])[found.first]]
        return pd.DataFrame({"key": keys, "n_words": np.diff(found.first), "n_removed": removed,
                             "kept": [kept[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]})

    return passages.cut_shared(docs, SEARCH, key, finish, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when passages of 35 words that stand elsewhere go."""
    rows = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
