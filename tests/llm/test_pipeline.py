"""The whole pipeline on a small source folder (all texts are made up for the tests)."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_stages_take_effect_one_after_the_other(spark, tmp_path):
    dice = np.random.default_rng(4)
    words = np.array(["ka", "to", "mi", "ru", "lo", "ne", "pi", "su", "da", "fe"])

    def prose():
        return " ".join("".join(dice.choice(words, 2)) for _ in range(60))

    rows = [(i, prose() + (" you stupid idiot, you pathetic loser" if i % 4 == 0 else "")) for i in range(1200)]
    clean = dict(rows)[1]
    rows += [(2001, clean), (2002, clean + " end"), (2003, "password=hunter2hunter2 " + prose()), (2004, None), (2005, ""), (None, prose())]
    root = str(tmp_path)
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(1200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")

    kept, read = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, root)
        read[name] = kept.collect() if name != "packing" else None
    ids = {name: {r["doc_id"] for r in rows} for name, rows in read.items() if rows}
    assert ids["toxicity"] == {i for i, _ in rows if i is None or i % 4 or i >= 2000} and ids["secrets"] == ids["near_duplicates"]
    assert ids["toxicity"] - ids["near_duplicates"] == {2001, 2002}
    assert next(r["text"] for r in read["secrets"] if r["doc_id"] == 2003).startswith("password=[secret] ")
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r["doc_id"] for r in packed} == ids["secrets"] and all(r["offset"] + r["length"] <= 2048 for r in packed)
