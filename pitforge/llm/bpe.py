"""Byte-pair encoding of a corpus by its distinct words, and decoding by a table of pieces.

A tokenizer that drops white space encodes each word alone, and a corpus repeats most of its words. So documents are
cut into words, each distinct word is encoded once, and its ids go back to every place that holds it.

Documents lie in chunks. A chunk lists its own distinct words and writes its documents as positions in that list. The
lists of all chunks meet in buckets by word, where the encoding happens; the ids return to their chunk, in the order of
its list. So what moves between executors is one entry per word and chunk, not one per word of text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitforge.llm import text

VOCABULARY = "word_bpe_49k.json"
CHUNK = 4_000_000


def packed(values: np.ndarray) -> bytes:
    """Compressed whole numbers below 2**32; bytes of one rank stand together, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(raw: bytes) -> np.ndarray:
    n = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def listed(found: Iterable[bytes], buckets: int) -> tuple[list[bytes], np.ndarray]:
    """Distinct words by bucket, and where each bucket's begin."""
    known = list(dict.fromkeys(found))
    bucket = np.fromiter(map(zlib.crc32, known), np.int64, len(known)) % buckets
    order = np.argsort(bucket, kind="stable")
    return [known[i] for i in order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def encode(docs: DataFrame, tokenizer: bytes, key: str = "doc_id") -> DataFrame:
    """key, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every document.

    The ids are those of the tokenizer file's own library for the whole text, without added special tokens. It must
    drop white space. Null and empty texts have no tokens. Repeated rows each return. The documents are read twice, so
    they must come from stored data; rows that change in between end the job with an error.
    """
    rows = text.in_small_batches(docs).select(F.col(key).alias("key"), "text")
    context, buckets = docs.sparkSession.sparkContext, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model, kind = context.broadcast(tokenizer), rows.schema["key"].dataType.simpleString()

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, part in text.named_chunks(batches, CHUNK):
            found, first = listed(chain.from_iterable(x.split() for x in text.encoded(part["text"])), buckets)
            used = np.flatnonzero(np.diff(first))
            yield pd.DataFrame({"chunk": chunk, "bucket": used, "words": [b" ".join(found[first[b] : first[b + 1]]) for b in used]})

    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own, known = Tokenizer.from_str(model.value.decode()), {}
        own.no_truncation()
        own.no_padding()
        for batch in batches:
            sizes, ids = [], []
            for raw in batch["words"]:
                found = raw.split()
                new = [w for w in found if w not in known]
                for w, x in zip(new, own.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False), strict=True):
                    known[w] = np.array(x.ids, "<u4").tobytes()
                own_ids = [known[w] for w in found]
                sizes.append(packed(np.fromiter(map(len, own_ids), np.int64, len(found)) // 4))
                ids.append(packed(np.frombuffer(b"".join(own_ids), "<u4")))
            yield pd.DataFrame({"chunk": batch["chunk"], "bucket": batch["bucket"], "sizes": sizes, "ids": ids})
        known.clear()
        text.release_memory()

    def place_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, part in text.named_chunks(batches, CHUNK):
            raw = text.encoded(part["text"])  # split twice, as the words of a chunk take many times its memory
            place = {w: i for i, w in enumerate(listed(chain.from_iterable(x.split() for x in raw), buckets)[0])}
            places = [packed(np.fromiter(map(place.__getitem__, x.split()), np.uint32)) for x in raw]
            yield pd.DataFrame({"chunk": chunk, "key": part["key"], "places": places})

    def join(texts: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
        encoded = encoded.sort_values("bucket")
        sizes = np.concatenate([np.zeros(0, np.int64), *map(unpacked, encoded["sizes"])]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, "<u4"), *map(unpacked, encoded["ids"])])
        begins, out = np.cumsum(sizes) - sizes, []
        for places in map(unpacked, texts["places"]):
            if len(places) and places.max() >= len(sizes):
                raise ValueError("the documents changed while they were encoded; store them first")
            each = sizes[places]
            ends = np.cumsum(each)
            out.append(ids[np.arange(each.sum()) + np.repeat(begins[places] - ends + each, each)].astype("<u4"))
        return pd.DataFrame({"key": texts["key"], "n_tokens": [len(x) for x in out], "token_ids": [x.tobytes() for x in out]})

    encoded = (rows.mapInPandas(list_words, "chunk long, bucket int, words binary").repartition(buckets, "bucket")
               .mapInPandas(encode_words, "chunk long, bucket int, sizes binary, ids binary"))
    texts = rows.mapInPandas(place_words, f"chunk long, key {kind}, places binary")
    return (texts.groupBy("chunk").cogroup(encoded.groupBy("chunk"))
            .applyInPandas(join, f"key {kind}, n_tokens long, token_ids binary").withColumnRenamed("key", key))


def pieces(tokenizer: bytes) -> list[str]:
    """The piece of every id; its length is the vocabulary's, whatever the corpus."""
    from tokenizers import Tokenizer

    table = Tokenizer.from_str(tokenizer.decode()).get_vocab(with_added_tokens=True)
    out = [""] * (max(table.values()) + 1)
    for piece, i in table.items():
        out[i] = piece
    return out


def decode(rows: DataFrame, tokenizer: bytes) -> DataFrame:
    """Adds ``decoded``: the pieces of token_ids joined by spaces, as a tokenizer without a decoder returns them."""
    rows = text.in_small_batches(rows).drop("decoded")
    table = rows.sparkSession.sparkContext.broadcast(pieces(tokenizer))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(table.value, object)
        for batch in batches:
            yield batch.assign(decoded=[" ".join(names[np.frombuffer(raw, "<u4")]) for raw in batch["token_ids"]])

    return rows.mapInPandas(join, StructType([*rows.schema, StructField("decoded", StringType())]))


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Content of a tokenizer file, read where the job is planned; it has a few megabytes at most."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = vocabulary()
    rows = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer), tokenizer)
    return rows.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
