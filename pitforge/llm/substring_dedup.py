"""Removes long byte strings that an earlier document has too, by suffix arrays.

The pieces of documents that may share a string meet in shards. Each shard sorts the suffixes of its pieces by
induction. In that order equal strings are neighbours, and the common prefix of each suffix with the one before it, kept
in text order, tells where a run of equal strings begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import passages
from pitforge.llm.suffix_array import suffix_array

WIDTH = 50
GRAM = 20
CHUNK = 2_000_000


def long_prefixes(raw: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """By place in the text, whether a suffix shares ``width`` bytes or more with the one sorted before it."""
    eight = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        eight = eight[:-n] | eight[n:] << np.uint64(8 * n)
    before = np.full(len(raw), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    for n in (*range(0, width - 8, 8), width - 8):
        at = at[eight[at + n] == eight[before[at] + n]]
    out = np.zeros(len(raw), bool)
    out[at] = True
    return out


def earlier_windows(held: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each piece that a piece with a smaller key has too; first > last for none."""
    size = np.array([len(x) + 1 for x in held])
    raw = np.frombuffer(b"\0".join([*held, b""]), np.uint8)
    begin = np.cumsum(size) - size
    t = np.append(raw.astype(np.uint16) + np.uint16(2), np.uint16(0))
    t[begin + size - 1] = 1
    piece = np.repeat(np.arange(len(held)), size)
    offset = np.arange(len(raw)) - begin[piece]
    is_window = offset + WIDTH < size[piece]
    order = suffix_array(t)[1:]
    order = order[is_window[order]]
    starts = np.flatnonzero(~long_prefixes(raw, order, WIDTH)[order])
    own = keys[piece[order]]
    least = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(order))))
    return passages.hull(piece[order[least < own]], offset[order[least < own]], len(held))


SEARCH = passages.Search(passages.bytes_of, WIDTH, GRAM, False, CHUNK, earlier_windows)


def remove_repeated(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, n_bytes, n_removed, n_spans and kept (UTF-8 bytes that may break inside a character) of every document.

    Each byte goes that lies in a string of WIDTH bytes which also starts in a document with a smaller key. Strings are
    looked for in the texts as given, not in what is left of them. Null texts are empty. Keys are whole numbers; a null
    key counts as the largest. Rows that repeat a key spare each other. The documents must be stored.
    """

    def finish(keys: pd.Series, found: passages.Symbols, gone: np.ndarray) -> pd.DataFrame:
        kept, removed = found.raw[~gone].tobytes(), passages.per_text(gone, found.first)
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        edge = found.first[:-1][found.first[:-1] < len(gone)]
        new[edge] = gone[edge]
        size = np.diff(found.first)
        ends = np.cumsum(size - removed)
        return pd.DataFrame({"key": keys, "n_bytes": size, "n_removed": removed, "n_spans": passages.per_text(new, found.first),
                             "kept": [kept[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]})

    return passages.cut_shared(docs, SEARCH, key, finish, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
                               ).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when strings of 50 bytes from earlier documents go."""
    rows = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
