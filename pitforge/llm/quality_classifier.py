"""Quality classifier: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader steps.

Features are single words and pairs of neighbours, as written and as shapes: a shape keeps punctuation and digits but
folds each run of letters into one letter that says upper or lower case. Pairs of one word twice count apart. A text's feature value is its share of the
text's n-grams, so long and short texts compare. The score is the sparse dot product through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import text

BITS = 18
#: Bound on the labelled documents that the model is fitted on, and on the characters in them.
SAMPLE = 12_000
SAMPLE_CHARS = 48_000_000
EPOCHS = 3
SCALE = 30.0
THRESHOLD = 0.3


@dataclass(frozen=True)
class Form:
    """How texts become feature values, and how the weights are regularised.

    ``folded`` ignores case and punctuation. ``counted`` takes the number of times an n-gram stands in the text, for
    labels that a single word decides; otherwise its share of the text counts, for labels about the whole.
    """

    folded: bool = False
    counted: bool = False
    rate: float = 0.5
    l1: float = 0.01


WHOLE_TEXT = Form()
SINGLE_WORDS = Form(folded=True, counted=True, rate=0.3, l1=6.0)
_FOLD = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _shape_hashes(found: text.Words) -> np.ndarray:
    shapes = _SHAPE[found.raw]
    kept = np.ones(len(shapes), bool)
    kept[1:] = shapes[1:] != shapes[:-1]
    at = np.concatenate([[0], np.cumsum(kept)])
    return text.span_hashes(text.prefix_hashes(shapes[kept]), at[found.starts], at[found.ends])


def features(texts: list[bytes], form: Form = WHOLE_TEXT) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, one column for each word of all texts in turn, and where each text's words begin.

    Number 0 is the intercept, which no word has.
    """
    found = text.words([x.translate(_FOLD) for x in texts] if form.folded else texts)
    ends = found.first[1:][np.diff(found.first) > 0] - 1
    written = found.hashes()
    kinds = [written] if form.folded else [written, _shape_hashes(found)]
    twice = np.zeros(len(written), np.uint64)
    twice[:-1] = written[:-1] == written[1:]
    out = np.empty((2 * len(kinds), len(written)), np.int32)
    for k, one in enumerate(kinds):
        after = np.roll(one, -1) * np.uint64(3) + twice
        after[ends] = 1
        for j, values in enumerate((one, one ^ after)):
            out[2 * k + j] = (values * np.uint64(text.BASE + 2 * (2 * k + j)) >> np.uint64(64 - BITS)).astype(np.int32)
    return np.maximum(out, 1), found.first


def cases(texts: list[bytes], form: Form = WHOLE_TEXT) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature numbers of each text with their values, the intercept first."""
    out = []
    for s in range(0, len(texts), 500):
        numbers, first = features(texts[s : s + 500], form)
        for a, b in zip(first[:-1], first[1:], strict=True):
            found, times = np.unique(numbers[:, a:b], return_counts=True)
            values = times if form.counted else SCALE * times / max(times.sum(), 1)
            out.append((np.concatenate([[0], found]).astype(np.int32), np.concatenate([[1.0], values]).astype(np.float32)))
    return out


def fit(cases: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, form: Form = WHOLE_TEXT) -> np.ndarray:
    """Weights after ``epochs`` passes; without cases all are zero, which scores everything 0.5."""
    z, n = np.zeros(2**BITS), np.zeros(2**BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > form.l1, (np.sign(z) * form.l1 - z) * form.rate / (1 + np.sqrt(n)), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(cases)):
            at, x = cases[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            more = ni + g * g
            z[at] = zi + g - (np.sqrt(more) - np.sqrt(ni)) / form.rate * w
            n[at] = more
    return weights(z, n).astype(np.float32)


def scores(texts: pd.Series, weights: np.ndarray, form: Form = WHOLE_TEXT) -> np.ndarray:
    """Probability of the label 1 for each text; empty and null texts have the intercept alone."""
    numbers, first = features(text.encoded(texts), form)
    each = np.zeros(numbers.shape[1] + 1)
    for row in numbers:
        each[1:] += weights[row]
    total = np.cumsum(each)[first]
    factor = 1.0 if form.counted else SCALE / np.maximum(np.diff(first) * len(numbers), 1)
    return 1 / (1 + np.exp(-np.clip(float(weights[0]) + factor * np.diff(total), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", form: Form = WHOLE_TEXT, sample: int = SAMPLE) -> np.ndarray:
    """Fits the model on labelled documents outside the held-out fifth, at most about ``sample`` of them.

    The sample is every document whose hashed id lies below a bound, so it is the same on every run. It is fitted in
    one task, which holds SAMPLE documents of SAMPLE_CHARS characters at most; the weights have a fixed size.
    Rows without id, text or label take no part.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("_label"))
    share = min(1.0, sample / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = (text.in_small_batches(docs).select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("doc_id", "text", "_label"))

    def run(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, keys, left = [], [], SAMPLE_CHARS
        for part in (part for batch in rows for part in text.chunks(batch)):
            if left > 0:
                raw = text.encoded(part["text"])
                left -= sum(map(len, raw))
                held += cases(raw, form)
                keys += [(str(k), crc32(x), y) for k, x, y in zip(part["doc_id"], raw, part["_label"], strict=True)]
        order = sorted(range(len(keys)), key=keys.__getitem__)  # the same on every run
        yield pd.DataFrame({"weights": [fit([held[i] for i in order], np.array([keys[i][2] for i in order]), form=form).tobytes()]})

    made = known.repartition(1).mapInPandas(run, "weights binary").collect()
    return np.frombuffer(made[0]["weights"], np.float32) if made else np.zeros(2**BITS, np.float32)


def held_out(key: str):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def score(docs: DataFrame, weights: np.ndarray, form: Form = WHOLE_TEXT, to: str = "score") -> DataFrame:
    """The documents with the column ``to``, which replaces any of that name. Only the text enters the score."""
    docs = text.in_small_batches(docs).drop(to)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [scores(part["text"], model.value, form) for part in text.chunks(batch.to_frame("text"))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn(to, of("text"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, weights).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
