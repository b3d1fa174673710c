"""Ids and decoded texts against the tokenizers library on whole texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitforge.llm import bpe

TEXTS = [None, "", "  \n", "Hello, world's end!", "a<|endoftext|>b <|startoftext|> c", "Ünḯ é x y 漢字🙂 ΣΑΣ ", "x" * 3000 + " 12345",
         "İstanbul \x1c\x85 can't we'll", "many words " * 5000, "tab\tand\x0bmore\x0c.\r\n"]


@pytest.fixture(scope="module")
def file():
    return bpe.vocabulary(os.environ["TOKENIZER_DIR"])


def test_round_trip_equals_the_library(spark, file, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK", 20_000)
    whole = Tokenizer.from_str(file.decode())
    folder = spark.conf.get("pitforge.test.scratch") + "/bpe"
    spark.createDataFrame([(i % 9, x, 5) for i, x in enumerate(TEXTS * 3)], "doc_id long, text string, chunk int").repartition(3).write.parquet(folder)
    docs = spark.read.parquet(folder)
    rows = bpe.decode(bpe.encode(docs, file), file).toPandas()
    want = [whole.encode(x or "", add_special_tokens=False).ids for x in TEXTS * 3]
    assert sorted((i % 9, tuple(x)) for i, x in enumerate(want)) == sorted((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in rows.itertuples())
    assert all(r.decoded == whole.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in rows.itertuples())
    assert (rows.n_tokens == rows.token_ids.map(len) // 4).all()


def test_empty_table(spark, file):
    assert bpe.encode(spark.createDataFrame([], "doc_id string, text string"), file).count() == 0
