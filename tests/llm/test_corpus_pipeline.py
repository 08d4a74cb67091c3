"""The corpus pipeline on a small corpus made up here."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(5)) for _ in range(n))
    item, copied = text(60), text(80)
    # made up: "zonk blarg" marks toxic texts
    texts = [text(70) + (" zonk blarg" if i % 5 == 0 else "") for i in range(600)] \
        + [copied] * 30 + [copied + " end"] * 5 + [text(30) + " " + item + " " + text(30)] + [None, "", None]
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), i, "mine") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, score int, tokens string"
    tables = {"documents": spark.createDataFrame(rows, names),
              "labels": spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    docs, kept = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)))
        kept[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns[:len(rows[0])] == tables["documents"].columns
    everyone = set(range(len(texts)))
    clean = {i for i in range(600) if i % 5}
    assert len(clean - kept["toxicity"]) <= 6 and len(kept["toxicity"] & (set(range(600)) - clean)) <= 6
    assert kept["toxicity"] - kept["near duplicates"] == set(range(601, 635))
    assert kept["near duplicates"] - kept["benchmark leaks"] == {635}
    assert {636, 637, 638} <= kept["shards"] <= kept["benchmark leaks"] <= everyone
    assert docs.where("tokens = 'mine' and score = doc_id").count() == docs.count()
