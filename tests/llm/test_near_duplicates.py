"""Groups against all pairs of full shingle sets, and components against a plain union."""

import numpy as np
import pytest

from pitforge.llm import components as C
from pitforge.llm import near_duplicates as N
from pitforge.llm.components import components


def plain_groups(rows, width, similarity=80):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= similarity * (len(sets[i]) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        least[root(i)] = min(k, least.get(root(i), k))
    return [(k, len(s), least[root(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_all_pairs(spark, width):
    order = np.random.default_rng(4)
    names = [f"w{i}" for i in range(2000)]
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a B"), (4, "a b c"), (5, " \t"), (6, "Éa b c d e f"), (7, "éa b c d e f")]
    for g in range(60):
        base = list(order.choice(names, order.integers(30, 300)))
        for _ in range(60 if g == 0 else order.integers(1, 6)):
            copy = list(base)
            for at in order.integers(0, len(base), order.integers(0, 1 + len(base) // 60)):
                copy[at] = str(order.choice(names))
            rows.append((len(rows) * 7 % 1009 + 10, " ".join(copy)))
    docs = spark.createDataFrame([(k, t, 1, 1) for k, t in rows], "doc_id long, text string, set int, key int")
    found = N.group(docs, width).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted(plain_groups(rows, width))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("block", [N.BLOCK, 150])
def test_independent_copies_join_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    order = np.random.default_rng(9)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base)]
    for c in range(1000):
        copy = list(base)
        for at in order.choice(50, 11, replace=False) * 8 + 3:
            copy[at] = f"new{c}_{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in N.group(docs, 4).collect()} == {0}


def test_deduplicated_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "same words here again and again", "x"), (1, "same words here again and again", "x"),
                                  (5, "same words here again and again", "y"), (None, "no key", None), (7, None, "z")],
                                 "doc_id long, text string, lang string")
    out = N.deduplicated(docs)
    assert out.columns == docs.columns and sorted(str(r["doc_id"]) for r in out.collect()) == ["1", "7", "None"]
    assert N.group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [C.AT_ONCE, 10])
def test_components_of_a_long_path(spark, monkeypatch, at_once):
    monkeypatch.setattr(C, "AT_ONCE", at_once)
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 5), (3, 1), (3, 2), (1, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 3: 1}
