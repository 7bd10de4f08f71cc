"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.secret_scan import REDACTED
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, read_table_rows


def test_pipeline_applies_every_stage(spark, medium_dir, out_dir):
    mixture = corpus_pipeline.run_pipeline(spark, medium_dir, out_dir).collect()
    tables = [
        pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == queries.documents(spark, medium_dir).columns
        for table in tables
    )
    non_toxic, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables
    )

    scores = queries.toxicity_scores(spark, medium_dir).collect()
    assert set(non_toxic) == {row.doc_id for row in scores if not row.predicted}

    min_id_by_text = {
        row["text"]: doc_id for doc_id, row in sorted(non_toxic.items(), reverse=True)
    }
    assert set(deduplicated) <= set(min_id_by_text.values()) and 0.95 * len(
        min_id_by_text
    ) < len(deduplicated) < len(non_toxic)

    benchmark_texts = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    clean_ids = {
        doc_id
        for doc_id, row in deduplicated.items()
        if not any(text in row["text"] for text in benchmark_texts)
    }
    assert (
        set(decontaminated) <= clean_ids < set(deduplicated)
        and len(clean_ids) - len(decontaminated) <= 2
    )

    ids_with_secrets = {
        doc_id
        for doc_id, row in decontaminated.items()
        if 'token = "' in row["text"].lower()
    }
    assert (
        ids_with_secrets
        and {
            doc_id
            for doc_id in decontaminated
            if redacted[doc_id] != decontaminated[doc_id]
        }
        == ids_with_secrets
    )
    assert all(
        REDACTED in row["text"] and row["n_chars"] == len(row["text"])
        for row in map(redacted.get, ids_with_secrets)
    )

    assert all(row.text == redacted[row.doc_id]["text"] for row in mixture)
    assert (
        len(mixture) == pytest.approx(len(redacted), rel=0.15)
        and max(row["copy"] for row in mixture) > 0
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_nulls_and_extra_columns(spark, small_dir, name, stage):
    docs = spark.createDataFrame(
        [(1, None, None, None, None)], DOCUMENTS_SCHEMA
    ).withColumn("score", F.lit("extra"))
    rows = stage(spark, docs, small_dir).select(docs.columns).collect()
    assert set(rows) <= set(docs.collect()) and (
        len(rows) == 1 or stage is corpus_pipeline.mix_sources
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_long_texts_duplicates_empty_tables_and_missing_n_chars(
    spark, small_dir, name, stage
):
    rows = [
        (1, generate_text(150_000, 1), "web"),
        *[(2, generate_text(60, 2), "web")] * 3,
    ]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, source STRING"
    ).coalesce(2)
    output_rows = sorted(stage(spark, docs, small_dir).select(docs.columns).collect())
    if stage is corpus_pipeline.mix_sources:
        assert set(output_rows) <= set(rows) and output_rows.count(rows[1]) % 3 == 0
    else:
        assert output_rows == (
            rows[:2] if stage is corpus_pipeline.remove_near_duplicates else rows
        )
    assert stage(spark, docs.filter("doc_id < 0"), small_dir).collect() == []
