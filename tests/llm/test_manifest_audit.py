"""Tests for auditing a dataset copy using only saved Merkle proofs and the root hash. All corruption and forgeries are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.manifest_audit import audit_copy
from shelfcast.llm.merkle import PROOF_PLACEHOLDER, Manifest
from shelfcast.sources.results import write_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.llm.plain_merkle import leaf_of

ROWS = [
    (doc_id, text, "en", f"source {doc_id % 3}", None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [
    (None,) * 5,
    (40, generate_text(100_000, 0), None, None, 1),
    *[(50, "again", "en", "web", 5)] * 3,
]
ALL_INTACT = {row[0]: "intact" for row in ROWS}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    manifest = Manifest.build(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA))
    return (
        write_table(
            manifest.proofs(), str(tmp_path_factory.mktemp("manifest") / "proofs")
        ),
        manifest.root,
    )


def collect_statuses(audit_df):
    return dict(audit_df.select("doc_id", "status").collect())


def test_audit_ignores_row_order_and_extra_columns(spark, saved):
    conflicting_columns = {
        name: F.lit(name) for name in ("leaf", "proof", "listed", "status")
    }
    copy_df = spark.createDataFrame(ROWS[::-1], DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    assert collect_statuses(audit_copy(copy_df, *saved)) == ALL_INTACT


def test_audit_reports_changed_missing_added_rows_and_count_mismatches(spark, saved):
    null_to_empty_row = (0, "", *ROWS[0][2:])
    added_row = (99, "new", "en", "web", 3)
    audit_df = audit_copy(
        spark.createDataFrame(
            [null_to_empty_row, ROWS[2], *ROWS[2:-1], added_row], DOCUMENTS_SCHEMA
        ),
        *saved,
    )
    assert sorted(audit_df.filter("status != 'intact'").collect()) == [
        (0, 1, 1, "changed"),
        (1, 1, 0, "missing"),
        (2, 1, 2, "changed"),
        (50, 3, 2, "changed"),
        (99, 0, 1, "added"),
    ]


def test_forged_rows_fail_proof_verification(spark, saved):
    proofs, root = saved
    valid_entry = proofs.filter("doc_id = 3").first()
    prefilled_step = valid_entry.proof[0].replace(PROOF_PLACEHOLDER, valid_entry.leaf)
    forged_proofs = [
        valid_entry.proof,
        [prefilled_step, *valid_entry.proof[1:]],
        [],
        [None],
        None,
    ]
    copy_df = spark.createDataFrame(
        [(doc_id, "forged", "en", "web", 6) for doc_id in range(len(forged_proofs))],
        DOCUMENTS_SCHEMA,
    )
    entries = [
        (row.doc_id, leaf_of(row.asDict()), forged_proofs[row.doc_id])
        for row in copy_df.collect()
    ]
    forged_proofs_df = spark.createDataFrame(
        entries, "doc_id bigint, leaf string, proof array<string>"
    )
    assert collect_statuses(
        audit_copy(copy_df, forged_proofs_df, root)
    ) == dict.fromkeys(range(len(forged_proofs)), "bad_proof")


def test_audit_handles_empty_tables_and_mismatched_root(spark, saved):
    (proofs, root), copy_df = saved, spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)
    assert collect_statuses(audit_copy(copy_df.limit(0), proofs.limit(0), None)) == {}
    assert collect_statuses(
        audit_copy(copy_df.limit(0), proofs, root)
    ) == dict.fromkeys(ALL_INTACT, "missing")
    assert collect_statuses(
        audit_copy(copy_df, proofs.limit(0), None)
    ) == dict.fromkeys(ALL_INTACT, "added")
    assert collect_statuses(audit_copy(copy_df, proofs, root[::-1])) == dict.fromkeys(
        ALL_INTACT, "bad_proof"
    )
