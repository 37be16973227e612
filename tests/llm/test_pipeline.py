"""Tests that each pipeline stage drops exactly the expected documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from fillscope.scratch import store
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def _write_inputs(spark, data_dir, doc_rows, benchmark_rows):
    docs = table(spark, doc_rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("lang_score", "n_dropped")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    footer = random_text(rng, 12)
    benchmark_item = random_text(rng, 40)
    original = random_text(rng, 300)
    texts = {n: f"{random_text(rng, 80)}\n{footer}" for n in range(1, 7)}
    texts |= {
        0: footer,
        10: None,
        11: "",
        12: "12 34 !!",
        20: original,
        21: f"{original} more",
    }
    texts |= {
        30: f"{random_text(rng, 50)} {benchmark_item}",
        40: random_text(rng, 50_000),
        None: random_text(rng, 9),
    }
    rows = [(doc_id, text, "aa", None) for doc_id, text in texts.items()]
    rows += [(50, random_text(rng, 90, "ru"), "ru", "web")]
    rows += [(51, random_text(rng, 90), None, "web")] * 2
    docs = _write_inputs(spark, tmp_path, rows, [(1, benchmark_item), (None, None)])

    remaining_ids = [row[0] for row in rows]
    input_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [0], [21, 51], [30]]
    ):
        docs = store(stage(spark, docs, str(tmp_path)), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_dtypes
        expected = [(doc_id, "mine", "mine") for doc_id in remaining_ids]
        assert_same_rows(docs.select("doc_id", "lang_score", "n_dropped"), expected)
    assert collect_rows(
        docs.filter(F.col("text").contains(footer)).select("doc_id")
    ) == [(6,)]
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert_same_rows(
        encoded.select("doc_id", "lossless"),
        [(doc_id, True) for doc_id in remaining_ids],
    )


def test_detects_benchmark_leak_after_line_dedup_removes_inner_lines(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = "\n".join(random_text(rng, count) for count in (13, 25, 25, 3))
    texts = [
        f"{random_text(rng, 80)} {benchmark_item} {random_text(rng, 80)}"
        for _ in range(6)
    ]
    rows = [
        (n, text, "aa", None) for n, text in enumerate([*texts, random_text(rng, 200)])
    ]
    _write_inputs(spark, tmp_path, rows, [(1, benchmark_item)])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")) == [
        (6,)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    _write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
