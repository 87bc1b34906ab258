"""End-to-end tests for the predefined plans and the corpus pipeline, using a synthetic corpus."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm import plans
from tallyhouse.storage.scratch import materialize
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_same_rows, get_final_plan, query_duckdb

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        frame(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("run", [*plans.PLANS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_corpus, run):
    assert run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "run", [plans.shuffled_shards, plans.secret_spans, plans.texts_without_boilerplate]
)
def test_native_plans_avoid_python_udfs_and_cross_joins(spark, sample_root, run):
    plan = get_final_plan(run(spark, str(sample_root / "sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "run", [plans.packed_pieces, plans.shuffled_shards, plans.archived_pages]
)
def test_results_are_stable_after_shuffle_output_loss(
    spark, sample_root, configure, run
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = run(spark, str(sample_root / "sf0.001"))
    expected = result_df.collect()
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert_same_rows(result_df, expected)


def test_cli_writes_shard_assignment_for_every_document(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(["shuffled_shards", sample_dir, str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    texts = query_duckdb(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))


def test_boilerplate_removal_and_deduplication_keep_one_intact_copy(spark, tmp_path):
    rng = random.Random(16)
    base_text = "\n".join(random_text(rng, 30) for _ in range(8))
    texts = [f"{base_text} {random_text(rng, 1)}" for _ in range(25)]
    docs = documents(spark, enumerate(texts * 2))
    for stage in (
        corpus_pipeline.drop_boilerplate_lines,
        corpus_pipeline.drop_near_copies,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
    (retained_row,) = docs.collect()
    assert retained_row.text == texts[retained_row.doc_id]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    footer = "Printed on page {} of the archive"
    benchmark_text = random_text(rng, 30)
    long_text = random_text(rng, 3000)
    clean_texts = {doc_id: random_text(rng, 80) for doc_id in range(12)}
    rows = [
        *(
            (doc_id, f"{text}\n{footer.format(doc_id)}")
            for doc_id, text in clean_texts.items()
        ),
        (20, f"{random_text(rng, 50)}. You are a worthless idiot."),
        (21, footer.format(77)),
        (22, long_text),
        (23, long_text),
        (24, f"{long_text} more"),
        (25, f"{random_text(rng, 40)} {benchmark_text} {random_text(rng, 40)}"),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [(1, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    frame(spark, [(0, 1, 0)], SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected_ids = {doc_id for doc_id, _ in rows}
    expected_dtypes = docs.dtypes
    removed_ids_by_stage = [{20}, {21}, {23, 24, 9001, 9002}, {25}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, str(tmp_path)), "stage"),
            expected_ids - removed_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    retained_rows = {row[:3] for row in docs.collect()}
    assert retained_rows >= {
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    }

    packed_df = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert packed_df.count() == docs.count()
    assert {row.doc_id for row in packed_df.collect()} == expected_ids
