"""Finds passages that documents share, by bringing equal windows of a fixed number of symbols together.

A symbol is a byte or a word. Every window takes the smallest hash of the short grams in it as its mark, so equal
windows have equal marks wherever they stand, and neighbouring windows mostly share one. A piece is a run of at most as
many windows as a window has grams, all with one mark.

1. Chunks of documents send their distinct marks to buckets, which tell them which marks occur elsewhere too.
2. Pieces with such marks travel to a shard chosen by the mark, and so do pieces that repeat a window of their own, if
   every repeat is to go. A piece that a chunk holds many times travels once.
3. Each shard compares its pieces and returns the stretch of each that is to go.
4. The chunks apply what they hear, and what they can tell alone about pieces that they hold more than once.

So a passage in every document costs a shard one entry per chunk, and no group of documents ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitforge.llm import text

LAST = np.iinfo(np.int64).max
#: Bytes of distinct pieces that a shard compares at once; more only if they share one mark.
AT_ONCE = 1_000_000


@dataclass
class Symbols:
    """Symbols of several texts; symbol i is the bytes starts[i] to ends[i] of ``raw``."""

    raw: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def bytes_of(texts: list[bytes]) -> Symbols:
    raw = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(raw))
    return Symbols(raw, raw, at, at + 1, np.cumsum([0, *map(len, texts)]))


def words_of(texts: list[bytes]) -> Symbols:
    found = text.words(texts)
    return Symbols(found.raw, found.hashes(), found.starts, found.ends, found.first)


@dataclass(frozen=True)
class Search:
    """What counts as a shared passage.

    ``compare`` gets the distinct pieces of a shard (bytes) and the smallest key of each, and returns for each the first
    and last window to remove, with first > last for none. With ``everywhere`` each of several equal windows goes;
    without, the one in the document with the smallest key stays.
    """

    symbols: Callable[[list[bytes]], Symbols]
    width: int
    gram: int
    everywhere: bool
    chunk: int
    compare: Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Pieces:
    """Pieces by first symbol and number of windows, with the text that each stands in, its mark and its content's hash."""

    start: np.ndarray
    windows: np.ndarray
    owner: np.ndarray
    mark: np.ndarray
    name: np.ndarray


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every stretch of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def pieces(found: Symbols, search: Search) -> Pieces:
    """All pieces of the texts; each window of ``width`` symbols within one text lies in exactly one."""
    grams = search.width - search.gram + 1
    if len(found.values) < search.width:
        return Pieces(*(np.zeros(0, np.int64),) * 3, *(np.zeros(0, np.uint64),) * 2)
    marks = smallest(text.window_hashes(found.values, search.gram), grams)
    owner = np.repeat(np.arange(len(found.first) - 1, dtype=np.int32), np.diff(found.first))
    inside = owner[: len(marks)] == owner[search.width - 1 :]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (inside[1:] != inside[:-1]) | (owner[1 : len(marks)] != owner[: len(marks) - 1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(marks)))
    size, start = size[inside[start]], start[inside[start]]
    parts = -(-size // grams)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, size = np.repeat(start, parts) + nth * grams, np.minimum(np.repeat(size, parts) - nth * grams, grams)
    name = text.span_hashes(text.prefix_hashes(found.values), start, start + size + search.width - 1)
    return Pieces(start, size, owner[start], text.mix(marks[start]), name)  # minima crowd near 0; buckets need them even


def repeat_inside(found: Symbols, own: Pieces, search: Search) -> np.ndarray:
    """Whether each piece holds the same window more than once."""
    out = np.zeros(len(own.start), bool)
    if len(out):
        hashes, ends = text.window_hashes(found.values, search.width), own.start + own.windows
        for apart in range(1, search.width - search.gram + 1):
            at = np.flatnonzero(hashes[apart:] == hashes[:-apart])
            piece = np.searchsorted(own.start, at, "right") - 1
            out[piece[(piece >= 0) & (at + apart < ends[piece])]] = True
    return out


def bucket_starts(marks: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's stretch of the sorted marks begins."""
    return np.searchsorted((marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def squeezed(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def restored(raw: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True), kind)


def stretches(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The stretches of ``raw`` one after the other."""
    size = ends - starts
    stop = np.cumsum(size)
    return raw[np.arange(stop[-1] if len(stop) else 0) + np.repeat(starts - stop + size, size)]


def cut_shared(docs: DataFrame, search: Search, key: str, finish: Callable, schema: str) -> DataFrame:
    """Applies ``finish`` to chunks of documents: it gets their keys, their symbols and which of these are to go.

    Keys are whole numbers. A null key counts as larger than all others. Null texts are empty. The documents are read
    several times, so they must come from stored data; rows that change in between end the job with an error.
    """
    rows = text.in_small_batches(docs).select(F.col(key).cast("long").alias("key"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, part in text.named_chunks(batches, search.chunk):
            marks = np.unique(pieces(search.symbols(text.encoded(part["text"])), search).mark)
            at = bucket_starts(marks, buckets)
            low = marks.astype("<u4")
            used = np.flatnonzero(np.diff(at))
            yield pd.DataFrame({"chunk": chunk, "bucket": used, "marks": [low[at[b] : at[b + 1]].tobytes() for b in used]})

    def find_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := list(batches):
            every = pd.concat(parts)
            size = every["marks"].map(len).to_numpy() // 4
            marks = np.frombuffer(b"".join(every["marks"]), "<u4").astype(np.uint64)
            marks |= np.repeat(every["bucket"].to_numpy(np.uint64), size) << np.uint64(32)
            ordered = np.sort(marks)
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            seen = np.zeros(len(marks), bool)
            if len(twice):
                seen = twice[np.minimum(np.searchsorted(twice, marks), len(twice) - 1)] == marks
            flags = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum(size)[:-1])]
            yield pd.DataFrame({"chunk": every["chunk"], "bucket": every["bucket"], "flags": flags})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, part in text.named_chunks(batches, search.chunk):
            raw = text.encoded(part["text"])
            keys = part["key"].astype("Int64").fillna(LAST).to_numpy(np.int64)
            yield pd.DataFrame({"chunk": [chunk], "keys": [squeezed(keys)], "sizes": [squeezed(np.array([len(x) for x in raw], np.int64))],
                                "raw": [squeezed(np.frombuffer(b"".join(raw), np.uint8))]})

    def unpack(packed: pd.DataFrame) -> tuple[np.ndarray, Symbols, Pieces]:
        if len(packed) != 1:
            raise ValueError("the documents changed while they were compared; store them first")
        row = packed.iloc[0]
        raw, ends = restored(row["raw"], "u1").tobytes(), np.cumsum(restored(row["sizes"], "i8"))
        found = search.symbols([raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])
        return restored(row["keys"], "i8"), found, pieces(found, search)

    def send_pieces(packed: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        keys, found, own = unpack(packed)
        marks, which, times = np.unique(own.mark, return_inverse=True, return_counts=True)
        at, seen = bucket_starts(marks, buckets), times > 1
        for bucket, bits in zip(flags["bucket"], flags["flags"], strict=True):
            a, b = at[bucket], at[bucket + 1]
            seen[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        sent = np.flatnonzero(seen[which] | repeat_inside(found, own, search) if search.everywhere else seen[which])
        sent = sent[np.lexsort((keys[own.owner[sent]], own.name[sent]))]
        sent = sent[np.concatenate([[True], own.name[sent][1:] != own.name[sent][:-1]])] if len(sent) else sent
        sent = sent[np.argsort(own.mark[sent], kind="stable")]
        at = bucket_starts(own.mark[sent], buckets)
        out = []
        for b in np.flatnonzero(np.diff(at)):
            i = sent[at[b] : at[b + 1]]
            begin, end = found.starts[own.start[i]], found.ends[own.start[i] + own.windows[i] + search.width - 2]
            out.append((packed["chunk"].iloc[0], b, own.mark[i].tobytes(), own.name[i].tobytes(), squeezed(keys[own.owner[i]]),
                        squeezed(end - begin), squeezed(stretches(found.raw, begin, end))))
        return pd.DataFrame(out, columns=["chunk", "bucket", "marks", "names", "keys", "sizes", "raw"])

    def compare_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = [row for batch in batches for row in batch.itertuples(index=False)]
        if not every:
            return
        count = [len(r.names) // 8 for r in every]
        mark, name = (np.frombuffer(b"".join(getattr(r, x) for r in every), np.uint64) for x in ("marks", "names"))
        key, size = (np.concatenate([restored(getattr(r, x), "i8") for r in every]) for x in ("keys", "sizes"))
        raw = np.concatenate([restored(r.raw, "u1") for r in every])
        begin = np.cumsum(size) - size
        order = np.lexsort((key, name, mark))
        new = np.concatenate([[True], name[order][1:] != name[order][:-1]])
        lead, group = order[new], np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        first, last = np.zeros(len(lead), np.int64), np.full(len(lead), -1, np.int64)
        # A piece that has its mark alone shares no window with another one. It may repeat its own, which matters only
        # where every repeat goes, and not if all of it goes as a copy.
        _, which, others = np.unique(mark[lead], return_inverse=True, return_counts=True)
        copies = np.bincount(group) > 1
        asked = np.flatnonzero((others[which] > 1) | (~copies if search.everywhere else False))
        used = lead[asked]
        share = (np.cumsum(size[used]) - size[used]) // AT_ONCE
        edge = np.flatnonzero(np.diff(mark[used], prepend=~mark[used[:1]]))
        cuts = edge[np.diff(share[edge], prepend=-1) > 0]
        for a, b in zip(cuts, np.append(cuts, len(used))[1:], strict=True):
            held = [raw[s : s + n].tobytes() for s, n in zip(begin[used[a:b]], size[used[a:b]], strict=True)]
            first[asked[a:b]], last[asked[a:b]] = search.compare(held, key[used[a:b]])
        begins, ends = first[group], last[group]
        whole = copies[group] if search.everywhere else key > key[lead][group]
        begins[whole], ends[whole] = 0, LAST >> 32
        edges = np.cumsum([0, *count])
        for r, a, b in zip(every, edges[:-1], edges[1:], strict=True):
            gone = np.flatnonzero(begins[a:b] <= ends[a:b])
            yield pd.DataFrame({"chunk": [r.chunk], "names": [name[a:b][gone].tobytes()], "spans": [
                squeezed(np.stack([begins[a:b][gone], ends[a:b][gone]]).astype("<i4"))]})

    def apply(packed: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
        keys, found, own = unpack(packed)
        first, last = np.zeros(len(own.name), np.int64), np.full(len(own.name), -1, np.int64)
        if len(heard):
            names = np.frombuffer(b"".join(heard["names"]), np.uint64)
            spans = np.concatenate([restored(x, "<i4").reshape(2, -1) for x in heard["spans"]], axis=1)
            if len(names):
                order = np.argsort(names)
                at = order[np.minimum(np.searchsorted(names, own.name, sorter=order), len(names) - 1)]
                known = names[at] == own.name
                first[known], last[known] = spans[0][at][known], spans[1][at][known]
        _, which, times = np.unique(own.name, return_inverse=True, return_counts=True)
        if search.everywhere:
            whole = times[which] > 1
        else:
            least = np.full(len(times), LAST)
            np.minimum.at(least, which, keys[own.owner])
            whole = keys[own.owner] > least[which]
        first[whole], last[whole] = 0, LAST >> 32
        last = np.minimum(last, own.windows - 1)
        gone = first <= last
        cover = np.zeros(len(found.values) + 1, np.int64)
        np.add.at(cover, own.start[gone] + first[gone], 1)
        np.add.at(cover, own.start[gone] + last[gone] + search.width, -1)
        return finish(keys_again(keys), found, np.cumsum(cover[:-1]) > 0)

    flags = (rows.mapInPandas(list_marks, "chunk long, bucket int, marks binary").repartition(buckets, "bucket")
             .mapInPandas(find_repeated, "chunk long, bucket int, flags binary"))
    packed = rows.mapInPandas(pack, "chunk long, keys binary, sizes binary, raw binary")
    sent = packed.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInPandas(
        send_pieces, "chunk long, bucket int, marks binary, names binary, keys binary, sizes binary, raw binary")
    heard = sent.repartition(buckets, "bucket").mapInPandas(compare_pieces, "chunk long, names binary, spans binary")
    return packed.groupBy("chunk").cogroup(heard.groupBy("chunk")).applyInPandas(apply, schema)


def keys_again(keys: np.ndarray) -> pd.Series:
    """Keys as they came, with nulls."""
    return pd.Series(keys, dtype="Int64").mask(keys == LAST)


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of flagged symbols of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])


def hull(piece: np.ndarray, window: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the windows given for each piece. Those between lie in bytes that go anyway."""
    first, last = np.full(count, LAST >> 32), np.full(count, -1)
    np.minimum.at(first, piece, window)
    np.maximum.at(last, piece, window)
    return first, last
