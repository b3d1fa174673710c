"""Runs against a plain search over all periods, with texts that are made up to repeat themselves."""

import numpy as np

from pitforge.llm import word_runs


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_kept(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    order = np.random.default_rng(8)
    texts = []
    for _ in range(250):
        words = [f"w{x}" for x in order.integers(0, order.choice([2, 3, 50]), order.integers(0, 250))]
        for _ in range(order.integers(0, 4)):
            stretch = [f"w{x}" for x in order.integers(0, order.choice([2, 3, 50]), order.integers(1, 70))]
            at = order.integers(0, len(words) + 1)
            words[at:at] = (stretch * 8)[: int(len(stretch) * order.uniform(2, 6))]
        texts.append(words)
    nested = (["a"] * 30 + ["b"]) * 5
    return [*texts, ["x"] * 23, ["x"] * 24, ["x"] * 700, nested, (nested + ["c"]) * 4, ["é", "e"] * 12, *(["same"] * 25,) * 3]


def test_all_runs_are_found(spark):
    texts = made_texts()
    rows = [(i, " \n".join(w), "x") for i, w in enumerate(texts)] + [(None, None, "x"), (-1, "", "x"), (-2, " \t", "x")]
    found = word_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) and all((by_id[k]["n_words"], by_id[k]["runs"], by_id[k]["kept"]) == (0, [], "") for k in (None, -1, -2))
    total = 0
    for i, words in enumerate(texts):
        want = plain_runs(words)
        total += len(want)
        assert [tuple(r) for r in by_id[i]["runs"]] == want
        assert by_id[i]["kept"] == plain_kept(words, want)
    assert total > 250


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 20 + "c " * 30), (2, "no run here"), (3, None)], "doc_id long, text string")
    first, second, third = word_runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 40, 30, 1, 30000)
    assert tuple(second)[1:6] == tuple(third)[1:6] == (0, None, None, None, None)
    assert second["runs_sha256"] == third["runs_sha256"] == third["collapsed_sha256"] != first["runs_sha256"]
    assert word_runs.run_report(docs.limit(0)).count() == 0
