"""Every stage of the corpus pipeline on odd rows: nulls, repeated rows, an empty table and extra columns."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token string, prefix int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents made up for the test; the word zwornixel marks toxic ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    item = text(30)
    docs = [text() + (" zwornixel" * 4 if k % 4 == 0 else "") for k in range(400)]
    clean = docs[1]
    docs += [None, "", " \n", clean, clean + " end", f"{text()}\n{item}\n{text()}", text(9000)]
    rows = [(k, t, "en" if k % 3 else None, "s", None, "x", k) for k, t in enumerate(docs)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[5], (None, text(), None, None, None, None, None)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_decides(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in out.collect()}
    assert sum(k in kept["toxicity"] for k in range(0, 400, 4)) < 5
    assert sum(k in kept["toxicity"] for k in range(400) if k % 4) > 290
    assert {400, 401, 402, 405, 406, None} <= kept["toxicity"].keys()
    assert 403 not in kept["line_dedup"] and kept["line_dedup"][1] == kept["toxicity"][1]
    assert kept["near_duplicates"].keys() & {1, 403, 404} == {1}
    assert kept["near_duplicates"].keys() >= {400, 401, 402}
    assert 405 not in kept["benchmark_decontamination"]
    assert len(kept["benchmark_decontamination"]) == len(docs.select("doc_id").distinct().collect()) - 1


def test_whole_run_and_empty_table(spark, tables, tmp_path):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} >= {1, 406} and not {r.doc_id for r in rows} & {403, 404, 405}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_get_documents_in_small_batches(spark, tables):
    corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 500000) text")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 20_000_000 and max(found) <= corpus_pipeline.BATCH_BYTES + 600_000
