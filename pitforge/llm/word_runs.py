"""Finds passages that repeat one stretch of words over and over, and keeps only their first period.

A run is a stretch of at least MIN_WORDS words and at least three times its smallest period that no neighbouring word
extends. Short periods are found by comparing the text with itself at each lag. Longer ones are found scale by scale: a
scale looks at windows of neighbouring positions and marks in each the one whose following words have the smallest hash.
Inside a run these marks come back after exactly one period, so each pair of successive equal marks is a seed, and the
longest stretch around it that keeps the seed's distance is the run. A text has fewer seeds than words on every scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitforge.llm import passages, text

MIN_WORDS = 24
TIMES = 3
#: Periods below this are found by direct comparison.
FIRST_SCALE = MIN_WORDS // TIMES
CHUNK = 4_000_000
FOUND = "key long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"


def extended(values: np.ndarray, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch [start, end) around each position in which words ``lag`` apart are equal, by halving steps."""
    prefix, n = text.prefix_hashes(values), len(values)
    start, end = at.copy(), at.copy()  # values[start:end] equals values[start + lag:end + lag]
    for step in 1 << np.arange(n.bit_length(), -1, -1):
        for more in (True, False):
            a = end if more else start - step
            ok = np.flatnonzero((a >= 0) & (a + step + lag <= n))
            same = ok[text.span_hashes(prefix, a[ok], a[ok] + step) == text.span_hashes(prefix, a[ok] + lag[ok], a[ok] + step + lag[ok])]
            if more:
                end[same] += step
            else:
                start[same] -= step
    return start, end + lag


def short_periods(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end and period of all stretches with a period below FIRST_SCALE, by direct comparison at each lag."""
    out = []
    for lag in range(1, min(FIRST_SCALE, len(values))):
        same = np.concatenate([[False], values[lag:] == values[:-lag], [False]])
        edge = np.flatnonzero(same[1:] != same[:-1])
        out.append((edge[0::2], edge[1::2] + lag, np.full(len(edge) // 2, lag)))
    return out


def seeds(values: np.ndarray, least: int, most: int, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks whose next equal mark follows after ``least`` to ``most`` words, and that distance.

    A mark is a position whose next ``most`` words have the smallest hash among ``spread`` neighbouring positions.
    """
    hashes = text.window_hashes(values, most)
    if len(hashes) < spread:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.full(spread - 1, ~np.uint64(0))
    highest_minimum = ~passages.smallest(np.concatenate([edge, ~passages.smallest(hashes, spread), edge]), spread)
    marks = np.flatnonzero(hashes == highest_minimum)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    apart = np.diff(marks)
    near = np.flatnonzero((hashes[marks[1:]] == hashes[marks[:-1]]) & (apart >= least) & (apart <= most))
    return marks[near], apart[near]


def find_runs(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of every run; text i has the words first[i] to first[i + 1]."""
    size = np.diff(first)
    t = np.insert(values, first[1:], text.mix(np.arange(1, len(size) + 1, dtype=np.uint64)))  # an own mark ends each text
    found, least = [(start, end, lag) for start, end, lag in short_periods(t)], FIRST_SCALE
    while TIMES * least <= size.max(initial=0):
        # Two periods of the shortest run hold all windows of ``spread`` positions with ``most`` words after each.
        most = least * 3 // 2
        held = np.flatnonzero(np.repeat(size >= TIMES * least, size + 1))
        part = t[held]
        at, lag = seeds(part, least, most, 2 * least + 1 - most)
        start, end = extended(part, at, lag)
        found.append((held[start], held[start] + end - start, lag))
        least = most + 1
    start, end, lag = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    long_ = end - start >= np.maximum(MIN_WORDS, TIMES * lag)
    start, end, lag = start[long_], end[long_], lag[long_]
    order = np.lexsort((lag, end, start))
    start, end, lag = start[order], end[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # multiples of a period span the same stretch
    start, end, lag = start[new], end[new], lag[new]
    begin = first[:-1] + np.arange(len(size))
    owner = np.searchsorted(begin, start, "right") - 1
    order = np.lexsort((lag, start))
    return tuple(x[order] for x in (owner, start - begin[owner], end - start, lag))


def collapse_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, n_words, runs and kept of every document.

    ``runs`` lists start (word number from 0), length and period by start, then period. ``kept`` joins by single spaces
    the words that no run contains after its first period. Null texts have no words. Repeated rows count each time, and
    keys are whole numbers or null. Words are compared by 64-bit hashes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text.chunks(batch, most=CHUNK):
                found = text.words(text.encoded(part["text"]))
                owner, start, length, period = find_runs(found.hashes(), found.first)
                cover = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(cover, found.first[owner] + start + period, 1)
                np.add.at(cover, found.first[owner] + start + length, -1)
                left = np.cumsum(cover[:-1]) == 0
                kept = passages.stretches(found.raw, found.starts[left], found.ends[left] + 1)
                stop = np.concatenate([[0], np.cumsum(found.ends[left] + 1 - found.starts[left])])
                kept[stop[1:] - 1] = ord(" ")
                kept, at = kept.tobytes(), stop[np.concatenate([[0], np.cumsum(left)])[found.first]]
                rows = np.array([start, length, period]).T.tolist()
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                yield pd.DataFrame({
                    "key": part["key"], "n_words": np.diff(found.first),
                    "runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in rows[a:b]] for a, b in zip(edges[:-1], edges[1:], strict=True)],
                    "kept": [kept[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]})

    rows = text.in_small_batches(docs).select(F.col(key).cast("long").alias("key"), "text")
    return rows.mapInPandas(run, FOUND).withColumnRenamed("key", key)


def run_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the run that repeats its period most often, and digests of runs and kept words.

    Of equally repetitive runs the first counts, then the one with the smaller period. Without a run its columns are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(
        F.floor(r.length / r.period).alias("whole"), ((r.length % r.period) / r.period).alias("rest"), (-r.start).alias("start"),
        (-r.period).alias("period"), r.length.alias("length")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = collapse_runs(docs, key).withColumn("best", F.array_max(ranked))
    period = -F.col("best.period")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        period.alias("period"), F.floor(F.col("best.length") * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
