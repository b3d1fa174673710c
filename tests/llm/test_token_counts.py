"""Section counts against whole-document encodings."""

import os

import numpy as np
import pytest

from pitforge.llm import token_counts as T

TEXTS = [None, "", "\n", "\n\n", "one line", "ends\n", "a b\n  \n\n  c d\ne", "naïve 漢字\n🙂🙂 x\r\ny", "x" * 5000 + "\n" + "y z " * 9000, "   \n   \n   x"]


@pytest.fixture(scope="module")
def ranks():
    return T.rank_file(os.environ["TOKENIZER_DIR"])


def test_counts_add_up_and_follow_the_rule(spark, ranks):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(TEXTS * 2)], "doc_id long, text string, section int")
    rows = T.section_tokens(docs, ranks).toPandas()
    coder, _ = T.encoding(ranks)
    for i, text in enumerate(TEXTS * 2):
        own, text = rows[rows.key == i].sort_values("section"), text or ""
        assert own.n_tokens.sum() == len(coder.encode_ordinary(text))
        assert "".join(text[a:b] for a, b in zip(own.start, own.end)) == text
        counts, at = np.zeros(len(own), int), 0
        if text.isascii():
            for token in coder.encode_ordinary(text):
                end = at + len(coder.decode_single_token_bytes(token))
                shares = [max(0, min(end, b) - max(at, a)) for a, b in zip(own.start, own.end)]
                counts[int(np.argmax(shares))] += 1
                at = end
            assert list(counts) == list(own.n_tokens)


def test_rule_for_tokens_over_borders():
    assert list(T.allocate(np.array([0, 3, 5]), np.array([3, 5, 9]), np.array([0, 4, 6, 9]))) == [2, 0, 1]


def test_empty_table(spark, ranks):
    assert T.section_tokens(spark.createDataFrame([], "doc_id string, text string"), ranks).count() == 0
