"""Removed strings and passages against plain scans over all windows, suffix arrays against sorted suffixes."""

from collections import Counter

import numpy as np
import pytest

from pitforge.llm import passages, substring_dedup, word_dedup
from pitforge.llm.fm_index import Index
from pitforge.llm.suffix_array import suffix_array


def made_texts():
    order = np.random.default_rng(5)
    names = [f"wörd{i}" for i in range(400)]
    text = lambda n: " ".join(order.choice(names, n))
    common, line = text(60), text(12)
    texts = [text(order.integers(1, 200)) for _ in range(80)]
    texts += [x for x in texts[:6]] + [common] * 5 + [f"{text(40)}\n{common} {text(30)}" for _ in range(25)]
    texts += [f"{line}\n{x}\n{line}" for x in texts[10:20]] + [texts[30][:700] + "X" + texts[30][700:]]
    return [*texts, None, "", " \n", "a " * 500, "a " * 300 + "b", "ab" * 40, "ab" * 40, "x" * 49, "x" * 50, "y" * 50, "y" * 51, "é" * 60, "\0" * 60, "\0" * 70]


def stored(spark, rows, name):
    folder = f"{spark.conf.get('pitforge.test.scratch')}/{name}"
    spark.createDataFrame([(k, x, 0) for k, x in rows], "doc_id long, text string, chunk int").repartition(3).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def plain_strings(rows, width=50):
    least, out = {}, []
    for k, x in rows:
        raw = (x or "").encode()
        for i in range(len(raw) - width + 1):
            s = raw[i : i + width]
            least[s] = min(k, least.get(s, k))
    for k, x in rows:
        raw = (x or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - width + 1):
            if least[raw[i : i + width]] < k:
                gone[i : i + width] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((k, len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def plain_words(rows, width=35):
    words = [(k, (x or "").encode().split()) for k, x in rows]
    times = Counter(tuple(w[i : i + width]) for _, w in words for i in range(len(w) - width + 1))
    out = []
    for k, w in words:
        gone = {i + j for i in range(len(w) - width + 1) if times[tuple(w[i : i + width])] > 1 for j in range(width)}
        out.append((k, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("at_once", [passages.AT_ONCE, 2000])
def test_all_repeats_go_and_nothing_else(spark, monkeypatch, at_once):
    monkeypatch.setattr(passages, "AT_ONCE", at_once)
    texts = made_texts()
    keys = np.random.default_rng(6).permutation(len(texts)).tolist()
    keys[3] = keys[80]
    rows = list(zip(keys, texts))
    docs = stored(spark, rows, "passages")
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substring_dedup.remove_repeated(docs).collect())
    assert found == sorted(plain_strings(rows))
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in word_dedup.remove_repeated(docs).collect())
    assert found == sorted(plain_words(rows))


def test_repeats_within_one_short_text(spark):
    texts = [" ".join([f"only{n}"] * n) for n in range(34, 64)]
    texts += [" ".join(f"of{size}_{i % size}" for i in range(n)) for size in (2, 3, 7, 20, 27, 28, 40) for n in (36, 41, 56, 62, 90)]
    rows = list(enumerate([*texts, "too short", "a plain end"]))
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in word_dedup.remove_repeated(stored(spark, rows, "short")).collect())
    assert found == sorted(plain_words(rows)) and found[6][2] == 40


def test_null_keys_and_empty_table(spark):
    docs = stored(spark, [(None, "z" * 80), (3, "z" * 80), (None, None)], "nulls")
    found = {(r["doc_id"], r["n_bytes"]): r["n_removed"] for r in substring_dedup.remove_repeated(docs).collect()}
    assert found == {(None, 80): 80, (3, 80): 0, (None, 0): 0}
    for module in (substring_dedup, word_dedup):
        assert module.remove_repeated(docs.limit(0)).count() == 0


def test_suffix_array_and_index():
    order = np.random.default_rng(7)
    for n in order.integers(1, 80, 150):
        t = np.append(order.integers(1, order.integers(2, 7), n), 0)
        assert list(suffix_array(t)) == sorted(range(n + 1), key=lambda i: list(t[i:]))
        width = int(order.integers(1, 5))
        windows = [tuple(t[i : i + width]) for i in range(n - width + 1)]
        twice = Index(t).repeated(t, np.arange(width, n + 1), width) if n >= width else []
        assert [i + width for i, w in enumerate(windows) if windows.count(w) > 1] == list(twice)
