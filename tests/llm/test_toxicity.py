"""Learning from document labels, on made-up texts with made-up insults and on the labelled tables."""

from __future__ import annotations

import random

from revlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, toxicity_report


def made_up(n=600):
    """Plain words, and in a third of the documents one sentence with a word that stands for an insult."""
    r = random.Random(4)
    plain = [a + b for a in "ba ko mi tu re".split() for b in "lo na si du ve".split()]
    docs = []
    for i in range(n):
        sentences = [" ".join(r.choices(plain, k=r.randint(3, 9))) for _ in range(r.randint(1, 8))]
        if i % 3 == 0:
            k = r.randrange(len(sentences))
            sentences[k] += " " + r.choice(["zzgrub", "Xxmook", "qqdolt"]) + " here"
        docs.append((i, ". ".join(sentences) + ".", int(i % 3 == 0)))
    return docs


def test_finds_documents_and_sentences(spark):
    docs = made_up()
    table = spark.createDataFrame(docs, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    for r in score_toxicity(table, model).where("doc_id >= 400").collect():
        assert (r["score"] >= 0.5) == bool(r["toxic"])
        assert len(r["offending"]) == r["toxic"]
        assert all(any(w in s for w in ("zzgrub", "Xxmook", "qqdolt")) for s in r["offending"])


def test_length_alone_does_not_make_a_text_toxic(spark):
    """Made-up plain sentences, half of them with a common word of little weight; then one made-up insult among them."""
    model = ToxicityModel(-7.0, {"zzgrub": 8.0, "lo": 0.5})
    plain = "Bako tusi. Mina lo reva. " * 5_000
    table = spark.createDataFrame([(1, plain), (2, plain + "Desi zzgrub here. " + plain)], "doc_id bigint, text string")
    clean, toxic = score_toxicity(table, model).orderBy("doc_id").collect()
    assert clean["score"] < 0.01 and clean["offending"] == []
    assert toxic["score"] >= 0.5 and toxic["offending"] == ["Desi zzgrub here"]


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x " * 20_000, 5)], "doc_id bigint, text string, score int")
    model = fit_toxicity(table, spark.createDataFrame([(1, None)], "doc_id bigint, toxic int"))
    rows = score_toxicity(table, model).collect()
    assert len(rows) == 3 and all(0 <= r["score"] < 0.01 and r["offending"] == [] for r in rows)
    assert score_toxicity(table.limit(0), model).collect() == []


def test_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = toxicity_report(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    hits = sum(r["predicted"] and r["toxic"] for r in rows)
    toxic = sum(r["toxic"] for r in rows)
    left_alone = sum(not r["predicted"] and not r["toxic"] for r in rows)
    assert hits / toxic > 0.8 and left_alone / (len(rows) - toxic) > 0.99
