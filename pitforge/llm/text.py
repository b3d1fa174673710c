"""Vectorised helpers over whole batches of texts: words, word hashes and sliding windows.

A word is a maximal run of characters other than the space and the control characters tab to carriage return.
Null texts count as empty. All functions are deterministic, so a task that runs again gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Rows that a Python worker gets at once.
BATCH_ROWS = 1000
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE modulo 2**64 and their inverses, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        steps = [np.full(n, x, np.uint64) for x in (BASE, _INVERSE)]
        for x in steps:
            x[0] = 1
        _powers = tuple(np.cumprod(x) for x in steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def encoded(texts: Iterable[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; null gives no bytes."""
    return [x.encode("utf-8", "surrogatepass") if isinstance(x, str) else b"" for x in texts]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` takes the hash of any stretch from it."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[0], out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal stretches get equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    prefix = prefix_hashes(values)
    return mix((prefix[width:] - prefix[:-width]) * powers(len(values))[1][: len(values) - width + 1])


@dataclass
class Words:
    """Words of several texts: byte stretches in ``raw``; text i has words first[i] to first[i + 1]."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(prefix_hashes(self.raw), self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: list[bytes]) -> Words:
    """Finds the words of every text."""
    raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    bounds = np.cumsum([0, *(len(x) + 1 for x in texts)])
    starts = edge[0::2]
    return Words(raw, starts, edge[1::2], np.searchsorted(starts, bounds))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Has the session hand rows to Python in batches of at most BATCH_ROWS, as whole texts are large rows."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, BATCH_ROWS)
    return docs


def release_memory() -> None:
    """Gives freed memory back to the machine, which a worker would otherwise keep for its next task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunks(frame: pd.DataFrame, column: str = "text", most: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cuts a batch into runs of whole rows with about ``most`` characters each, so that memory stays bounded."""
    if len(frame):
        sizes = frame[column].map(lambda x: len(x) if isinstance(x, str | bytes) else 0).to_numpy()
        for _, part in frame.groupby((np.cumsum(sizes) - sizes) // most, sort=False):
            yield part
        release_memory()


def named_chunks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """Chunks with a number of their own, the same whenever the same partition of stored rows is read again."""
    for n, part in enumerate(part for batch in batches for part in chunks(batch, most=most)):
        name = blake2b(f"{TaskContext.get().partitionId()} {n}".encode(), digest_size=8)
        for x in encoded(part["text"]):
            name.update(x)
        yield int.from_bytes(name.digest(), "little", signed=True), part
