"""Each stage of the corpus pipeline on made-up documents with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

CLASHING = ["score", "offending", "copy", "size", "pass", "taken", "mix_plan", "n_removed", "n_lines", "component_id", "carried", "part", "block"]


@pytest.fixture(scope="module")
def docs(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, "a"), (2, text + " more", "a"), (2, text + " more", "a"), (3, None, "a"), (4, "", None), (None, "no id here", "b"),
            (5, "Some other text, on its own.", None), (6, "first line\n" + text + "\nlast line", "b"), (7, text + "\nanother end", "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return table.selectExpr("*", *(f"concat('own ', '{c}') AS `{c}`" for c in CLASHING), "length(text) AS n_chars")


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (5, None)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, stage, docs, folder):
    found = dict(pipeline.STAGES)[stage](spark, docs, folder)
    rows = found.collect()
    assert found.columns == docs.columns
    assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_toxicity_keeps_what_no_label_speaks_against(spark, docs, folder):
    assert kept(spark, "toxicity", docs, folder) == sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


def test_line_dedup_shortens_later_texts(spark, docs, folder):
    found = dict(kept(spark, "line dedup", docs, folder))
    assert found[6] == "first line\nlast line"
    assert found[7] == "another end" and found[3] is None and found[4] == "" and found[None] == "no id here"


def test_near_duplicates_leave_one_of_each_group(spark, docs, folder):
    assert [doc for doc, _ in kept(spark, "near duplicates", docs, folder)] == [1, 3, 4, 5, None]


def test_mixing_repeats_documents(spark, docs, folder):
    ids = {doc for doc, _ in kept(spark, "mixing", docs, folder)}
    assert ids and ids <= {1, 2, 5, 6, 7, None}


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES[:4]])
def test_empty_table(spark, docs, folder, stage):
    assert kept(spark, stage, docs.limit(0), folder) == []


def test_whole_run_decodes_to_the_texts(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert rows and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in rows)
