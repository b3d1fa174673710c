"""Quality rules against a plain count, host rates against hand-made hosts, and the classifier on held-out rows."""

from collections import Counter

import numpy as np
import pytest

from pitforge.llm import quality_classifier, quality_rules

TEXTS = [None, "", " \t\n", "one two", "a b c d e f g h i j k l", "x y z w v x y z w v x y z q", "é ü — ü é x #*$",
         "same line\nother\nsame line\n\n \nsame line", "w " * 30_000, "a b c\x1cd"]


def plain(text):
    words = (text or "").replace("\x1c", "\x01").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, x, "h", 1.5) for i, x in enumerate(TEXTS + TEXTS)], "doc_id long, text string, source string, key double")
    rows = {r["key"]: r for r in quality_rules.judge(docs).collect()}
    assert len(rows) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS + TEXTS):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain(text), text
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])


def test_bad_host_is_rejected_and_small_host_is_not_condemned(spark):
    good = "the quick brown fox jumps over the lazy dog and runs far away"
    rows = [(i, good if i % 10 else "short", f"site{i % 20}") for i in range(2000)]
    rows += [(5000 + i, "short" if i % 10 else good, "spam") for i in range(500)]
    rows += [(6000, "short", "tiny"), (6001, good, "tiny"), (6002, good, None), (None, None, None)]
    out = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    by_host = {r["host"]: r["host_rate"] for r in out}
    assert by_host["spam"] > 0.8 and 0.01 < by_host["tiny"] < 0.5 and by_host[None] is None
    assert not any(r["kept"] for r in out if r["host"] == "spam")
    assert all(r["kept"] for r in out if r["key"] in (6001, 6002))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.judge(docs).count() == 0
    weights = quality_classifier.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_classifier.score(docs, weights).count() == 0


def test_classifier_separates_held_out_rows(spark):
    order = np.random.default_rng(1)
    names = [f"w{''.join(map(str, x))}" for x in order.integers(0, 9, (300, 2))]

    def made(i):
        words = order.choice(names, order.integers(12, 200))
        return " ".join(words) if i % 3 else " ".join(f"{w}###" for w in words)

    texts = [(i, made(i), 7) for i in range(900)]
    docs = spark.createDataFrame([*texts, (None, None, 7), (900, None, 7), (901, "", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, quality int")
    weights = quality_classifier.train(docs, labels)
    rows = quality_classifier.score(docs, weights).withColumn("out", quality_classifier.held_out("doc_id")).collect()
    held = [r for r in rows if r["out"] and r["doc_id"] < 900]
    assert len(rows) == 903 and len(held) > 100
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in held)
    assert all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_features_of_nothing(texts):
    numbers, first = quality_classifier.features([b"" for _ in texts])
    assert numbers.shape == (4, 0) and len(first) == len(texts) + 1
