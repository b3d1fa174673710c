"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens at their borders than the model will see. So the whole document is
encoded once, every token keeps its character span, and spans are joined to sections by position. A token that
crosses a border belongs to the section that holds most of its characters, and to the earlier one on a tie.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import text

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "section int, start long, end long, n_tokens long"


@lru_cache(2)
def encoding(ranks: bytes):
    """The tokenizer of a rank file, and the number of bytes of each of its tokens."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(x) for x in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def token_spans(value: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token, in characters. Tokens inside one character share its position."""
    coder, sizes = encoding(ranks)
    ends = np.cumsum(sizes[coder.encode_ordinary(value)]) if value else np.zeros(0, np.int64)
    if not value.isascii():
        raw = np.frombuffer(value.encode("utf-8", "surrogatepass"), np.uint8)
        ends = np.cumsum((raw & 0xC0) != 0x80)[ends - 1]
    return np.concatenate([[0], ends[:-1]])[: len(ends)], ends


def line_borders(value: str) -> np.ndarray:
    """Sections are lines; a line feed closes its own line. Gives the section starts and the text's length."""
    out = [0]
    while (at := value.find("\n", out[-1]) + 1) and at < len(value):
        out.append(at)
    return np.array([*out, len(value)])


def allocate(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section under the rule above. A token may span any number of sections."""
    first = np.searchsorted(borders, starts, "right") - 1
    first = np.clip(first, 0, len(borders) - 2)
    section = first.copy()
    for i in np.flatnonzero(ends > borders[first + 1]):
        last = int(np.searchsorted(borders, ends[i], "left"))
        edges = np.clip(borders[first[i] : last + 1], starts[i], ends[i])
        section[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(borders) - 1)


def section_tokens(docs: DataFrame, ranks: bytes, key: str = "doc_id", borders=line_borders) -> DataFrame:
    """One row per section: key, section (from 0), its character span and its number of tokens.

    The counts of a document add up to the tokens of its whole text. An empty or null text has one empty section
    without tokens. ``borders`` cuts a text into fields or sections of another kind. Repeated rows each return.
    """
    rows = text.in_small_batches(docs).select(F.col(key).alias("key"), "text")
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text.chunks(batch):
                edges = [borders(x or "") for x in part["text"]]
                counts = [allocate(*token_spans(x or "", table.value), e) for x, e in zip(part["text"], edges, strict=True)]
                each = [len(x) for x in counts]
                yield pd.DataFrame({
                    "key": part["key"].repeat(each), "section": np.concatenate([np.arange(n) for n in each]),
                    "start": np.concatenate([x[:-1] for x in edges]), "end": np.concatenate([x[1:] for x in edges]),
                    "n_tokens": np.concatenate(counts)})

    return rows.mapInPandas(run, f"key {rows.schema['key'].dataType.simpleString()}, {SCHEMA}")


def rank_file(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Content of a vocabulary file, read where the job is planned; it has a few megabytes at most."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, counted in whole documents."""
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), rank_file()).withColumnRenamed("key", "doc_id")
