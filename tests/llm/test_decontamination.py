"""Benchmark passages in documents against a plain scan; all texts are made up."""

import re

import numpy as np
import pytest

from pitforge.llm import decontamination
from pitforge.llm.fm_index import Index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    phrases = {}
    for i, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[s : s + 10]), set()).add(i)
    out = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in phrases:
                    hit.update(range(s, s + n))
                    found |= phrases[tuple(w[s : s + n])]
        out.append((key, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def made_up():
    order = np.random.default_rng(9)
    names = [f"Wö{i}" if i % 3 else f"w{i}X" for i in range(60)]
    text = lambda n: " ".join(order.choice(names, n))
    items = [(i, text(order.integers(10, 40))) for i in range(30)]
    items += [(100, items[0][1]), (100, "Only this"), (101, items[1][1][:80]), (None, items[2][1]), (102, None), (103, " .,"), (104, "twice twice twice"), (7, "w3X")]
    docs = []
    for i in range(200):
        parts = [text(order.integers(0, 60))]
        for _ in range(order.integers(0, 4)):
            w = (items[order.integers(0, 34)][1] or "").split()
            a = order.integers(0, 12)
            parts += [", ".join(w[a : a + order.integers(5, 30)]).upper(), text(order.integers(0, 20))]
        docs.append((i, "\n".join(parts)))
    return docs + [(300, None), (301, ""), (302, "twice " * 900), (None, "only THIS"), (303, "the end is only"), (304, "this starts it"), (5, docs[5][1])], items


@pytest.mark.parametrize("most, shard", [(decontamination.BLOCK, decontamination.SHARD), (2000, 3000)])
def test_hits_equal_a_plain_scan(spark, monkeypatch, most, shard):
    monkeypatch.setattr(decontamination, "SHARD", shard)
    docs, items = made_up()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(3)
    found = decontamination.find_benchmark(rows, spark.createDataFrame(items, "item_id long, text string"), most=most).collect()
    low = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(low((r["doc_id"], r["n_words"], r["n_hit"], r["items"])) for r in found) == sorted(map(low, plain(docs, items)))
    texts = {r["doc_id"]: r for r in found}
    assert [tuple(s) for s in texts[302]["spans"]] == [(0, 900)] and sum(r["n_hit"] > 0 for r in found) > 100


def test_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Hé said: one two, THREE! And left."), (2, None), (3, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two three"), (2, "left")], "item_id long, text string")
    found = decontamination.find_benchmark(docs, items).select("doc_id", decontamination.without_spans("text", "spans").alias("t"))
    assert dict(found.collect()) == {1: "Hé said: ! And .", 2: None, 3: "none"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.find_benchmark(docs.limit(0), items).count() == 0
    assert [(r["n_words"], r["n_hit"]) for r in decontamination.find_benchmark(docs, items.limit(0)).collect()] == [(2, 0)]


def test_places_of_patterns():
    order = np.random.default_rng(10)
    for n in (1, 20, 300):
        t = np.append(order.integers(1, 4, n), 0)
        index = decontamination.Locator(t)
        assert sorted(index.places(np.arange(n + 1))) == list(range(n + 1))
        assert isinstance(index, Index)
