"""The whole pipeline over a few documents, with planted junk, copies and secrets. The secret is made up."""

import numpy as np

import corpus_pipeline

SECRET = "0123456789abcdef" * 3


def test_stages_take_effect(spark, monkeypatch):
    order = np.random.default_rng(8)
    names = ["w" + "".join(map(str, x)) for x in order.integers(0, 9, (500, 3))]
    texts = [" ".join(order.choice(names, 80)) for _ in range(300)]
    texts = [x if i % 5 else " ".join(f"{w}###" for w in x.split()) for i, x in enumerate(texts)]
    texts = [x if i % 7 else f"{x} nasty nasty" for i, x in enumerate(texts)]
    texts += [texts[1]] * 20 + [texts[2] + " more", f"{texts[3]} token={SECRET}", None, ""]
    rows = [(i, x, "en", f"src{i % 3}", len(x or ""), "kept") for i, x in enumerate(texts)]
    folder = spark.conf.get("pitforge.test.scratch") + "/corpus"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs]
    for name, stage in corpus_pipeline.STAGES:
        out = f"{folder}/{len(left)}"
        stage(spark, left[-1], folder).write.parquet(out)
        left.append(spark.read.parquet(out))
        assert name == "tokenization" or left[-1].columns == docs.columns
    ids = [{r["doc_id"] for r in x.select("doc_id").collect()} for x in left]
    good = {i for i in range(300) if i % 5}
    assert good <= ids[1] and not ids[1] & {i for i in range(300) if i % 5 == 0}
    assert good <= ids[2] and not ids[2] & set(range(300, 322)) and left[2].count() == len(ids[2])
    assert ids[3] == ids[2] and left[3].where(f"text like '%{SECRET}%'").count() == 0
    toxic = {i for i in good if i % 7 == 0}
    assert len(good - toxic - ids[4]) < 0.03 * len(good) and len(toxic & ids[4]) < 0.5 * len(toxic)
    assert ids[5] == ids[4] and left[5].count() == left[4].count()
    assert corpus_pipeline.run(spark, folder).count() == left[5].count()
