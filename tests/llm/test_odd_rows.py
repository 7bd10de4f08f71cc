"""Edge-case tests for every operator: nulls, duplicate rows, malformed and very long texts, column name conflicts and empty tables."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.decontamination import drop_contaminated, find_leaks
from shelfcast.llm.fertility import apply_quality_rules
from shelfcast.llm.mixing import compute_mixing_rates, resample_documents
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.secret_scan import REDACTED, SecretScanner
from shelfcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from shelfcast.llm.substrings import remove_repeats
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text

CONFLICTING_COLUMNS = "row path score label order leaks findings scores gaps fingerprint first_id rate size draw marks a.b".split()
ROWS = [
    (None, None, None, None, None),
    (None, generate_text(60, 0), "en", "web", 1),
    (1, None, "en", "web", None),
    (2, generate_text(60, 2), None, None, None),
    *[(3, generate_text(60, 3), "en", "web", 1)] * 3,
    (4, generate_text(200_000, 4), "en", "web", 1),
]


def labels(docs):
    return docs.select("doc_id", F.lit(0).alias("label"))


def items(docs):
    schema = "item_id INT, question STRING, answer STRING"
    return docs.sparkSession.createDataFrame(
        [(None, generate_text(30, 2), None)], schema
    )


# Each entry pairs an operator with its expected row count on the edge-case table.
REPORTS = {
    "token_counts": (
        lambda docs: count_tokens(
            docs, resolve_vocabulary_path(queries.COUNTING_TOKENIZER)
        ),
        9,
    ),
    "quality_rules": (
        lambda docs: apply_quality_rules(
            docs, [resolve_vocabulary_path(queries.FERTILITY_VOCABULARIES[0])]
        ),
        9,
    ),
    "quality_scores": (
        lambda docs: QualityModel.fit(docs, labels(docs)).score(docs),
        9,
    ),
    "toxicity_scores": (
        lambda docs: ToxicityModel.fit(docs, labels(docs)).score(docs),
        9,
    ),
    "near_duplicates": (near_duplicate_groups, 7),
    "repeated_passages": (remove_repeats, 5),
    "secret_findings": (SecretScanner("1D").scan, 0),
    "leaks": (lambda docs: find_leaks(docs, items(docs)), 9),
}
FILTERS = {
    "toxic": (lambda docs: ToxicityModel.fit(docs, labels(docs)).drop_toxic(docs), 9),
    "near_duplicates": (drop_near_duplicates, 5),
    "contaminated": (lambda docs: drop_contaminated(docs, items(docs)), 8),
    "secrets": (SecretScanner("1D").redact, 9),
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Synthetic row whose text is invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 5L, CAST(X'6162FF20C328' AS STRING), 'en', 'web', 1L"
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).union(invalid_utf8_df).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_expected_row_counts(docs, name):
    operator, expected_count = REPORTS[name]
    assert len(operator(docs).collect()) == expected_count
    assert operator(docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_pass_rows_through_unchanged(docs, name):
    operator, expected_count = FILTERS[name]
    filtered_df = operator(docs)
    rows = filtered_df.collect()
    assert (
        filtered_df.columns == docs.columns
        and len(rows) == expected_count
        and set(rows) <= set(docs.collect())
    )
    assert operator(docs.filter("doc_id < 0")).collect() == []


def test_mixing_preserves_rows_and_overwrites_only_output_columns(docs):
    mixture = resample_documents(
        docs.withColumn("copy", F.lit("old")),
        compute_mixing_rates(docs, exponent=1, epochs=6),
    )
    assert mixture.dtypes == [
        *docs.dtypes,
        ("copy", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert set(mixture.drop("copy", "shuffle_key").collect()) == set(docs.collect())
    empty_df = docs.filter("doc_id < 0")
    assert resample_documents(empty_df, compute_mixing_rates(empty_df)).collect() == []


def test_secret_scanner_handles_duplicate_rows_and_conflicting_columns(docs):
    # Append a fake credential.
    docs_with_secret = docs.withColumn(
        "text", F.concat("text", F.expr("if(doc_id = 3, ' pwd=Made9up1', '')"))
    )
    assert [
        row[:3] for row in SecretScanner("1D").scan(docs_with_secret).collect()
    ] == [(3, len(ROWS[4][1]) + 5, "Made9up1")] * 3
    redacted = (
        SecretScanner("1D").redact(docs_with_secret).filter("doc_id = 3").collect()
    )
    assert (
        redacted
        == [(3, f"{ROWS[4][1]} pwd={REDACTED}", *ROWS[4][2:], *CONFLICTING_COLUMNS)] * 3
    )
