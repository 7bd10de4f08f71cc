"""Verify a copy of a corpus against saved Merkle proofs when the original is no longer available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.merkle import LEAF_COLUMNS, compute_root_from_proof, leaf_digest


def audit_copy(
    copy_df: DataFrame,
    proofs: DataFrame,
    root: str | None,
    columns: Sequence[str] = LEAF_COLUMNS,
) -> DataFrame:
    """Return row counts in the proofs (``n_listed``) and the copy (``n_found``) for each ``doc_id`` in either table.

    Only ``root`` is trusted. ``status`` is the first of these that applies:

    - ``bad_proof``: one of the ID's proofs does not reproduce the root from its ``leaf``;
    - ``added`` or ``missing``: the ID appears only in the copy, or only in the proofs;
    - ``changed``: its rows differ in any of the ``columns``, or in their duplicate counts;
    - ``intact``.

    A row removed from both tables is not detected; recompute the copy's Merkle root to catch that. Null is treated
    as a regular ID, other columns are ignored, and two empty tables return no rows. Only digests are shuffled,
    and duplicates are aggregated before the shuffle.
    """
    doc_id = F.col("doc_id").cast("bigint")
    is_invalid_proof = ~F.coalesce(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.lit(root),
        F.lit(False),
    )
    expected_leaves = proofs.select(
        doc_id, "leaf", F.lit(True).alias("listed"), is_invalid_proof.alias("unproven")
    )
    actual_leaves = copy_df.select(
        doc_id, leaf_digest(columns), F.lit(False), F.lit(False)
    )
    leaf_counts = (
        expected_leaves.union(actual_leaves)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count_if("listed").alias("times_listed"),
            F.count_if(~F.col("listed")).alias("times_found"),
            F.bool_or("unproven").alias("unproven"),
        )
    )
    n_listed = F.sum("times_listed")
    n_found = F.sum("times_found")
    status = (
        F.when(F.bool_or("unproven"), "bad_proof")
        .when(n_listed == 0, "added")
        .when(n_found == 0, "missing")
        .when(F.bool_or(F.col("times_listed") != F.col("times_found")), "changed")
        .otherwise("intact")
    )
    return leaf_counts.groupBy("doc_id").agg(
        n_listed.alias("n_listed"), n_found.alias("n_found"), status.alias("status")
    )
