"""Merkle manifest for a corpus, with a global root, a subroot per source and an inclusion proof per row.

Leaves are split into fixed-height subtrees, and adjacent subtrees are grouped into superblocks. In the
bottom-up pass, each superblock emits only its subtree roots. In the top-down pass, a superblock's leaves
are cogrouped with the few outer nodes its subtrees need. A single task then hashes the subtrees,
concatenates the inner and outer path of each proof, and recomputes the root. Full proofs are never shuffled.

A proof has one step per level: the concatenated digests of the node's sibling group, with the node's own
digest replaced by ``PROOF_PLACEHOLDER``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.operators.frames import (
    broadcast_if_small,
    create_parameter_grid,
    with_global_row_number,
)
from shelfcast.workspace import checkpointed

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"

_PROOF_STEP_PATTERN = rf"\A([0-9a-f]{{64}})*[{PROOF_PLACEHOLDER}]([0-9a-f]{{64}})*\z"
_NODE_COLUMNS = ["position", "start", "size", "digest"]
_OUTER_PATH_SCHEMA = "subtree bigint, subroot string, path array<string>"
_PROOF_SCHEMA = "doc_id bigint, position bigint, leaf string, subroot string, proof array<string>, folded_root string"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout. ``arity`` is the branching factor; ``subtree_levels`` sets task size without affecting digests."""

    arity: int = 3
    subtree_levels: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.subtree_levels < 1:
            raise ValueError(
                "A tree needs an arity of two or more, and subtrees of at least one level."
            )

    @property
    def subtree_width(self) -> int:
        """The number of nodes in the bottom level of a full subtree."""
        return self.arity**self.subtree_levels


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of a row's values, each encoded as ``<byte count>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    fields = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*fields), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, to verify a row without the rest of the corpus.

    Returns null unless every step consists of complete digests and exactly one placeholder. A step without
    a placeholder would produce the same root for any leaf.
    """

    def apply_step(node: Column, step: Column) -> Column:
        return F.when(
            step.rlike(_PROOF_STEP_PATTERN),
            F.sha2(F.replace(step, F.lit(PROOF_PLACEHOLDER), node), 256),
        )

    return F.aggregate(proof, leaf, apply_step)


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _apply_proof(node: str, proof: Iterable[str]) -> str:
    for step in proof:
        node = _sha256_hex(step.replace(PROOF_PLACEHOLDER, node))
    return node


@dataclass(frozen=True)
class _Subtree:
    """A subtree's ordered bottom-level rows and the digests of every level up to its root."""

    first: int
    rows: list
    levels: list[list[str]]
    arity: int

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def paths(self, outer_path: Iterable[str]) -> list[list[str]]:
        """Return each row's proof steps up to the subtree root, followed by ``outer_path``."""
        paths = [list(outer_path)]
        for level in reversed(self.levels[:-1]):
            sibling_groups = (
                level[start : start + self.arity]
                for start in range(0, len(level), self.arity)
            )
            paths = [
                [
                    "".join(
                        [*siblings[:index], PROOF_PLACEHOLDER, *siblings[index + 1 :]]
                    ),
                    *parent_path,
                ]
                for siblings, parent_path in zip(sibling_groups, paths)
                for index in range(len(siblings))
            ]
        return paths


@dataclass(frozen=True)
class _Tier:
    """The forest levels processed by one layer of superblocks. A full subtree covers ``span`` leaves.

    A node is identified by the ``position`` of its first leaf, and its tree by the ``start`` and ``size`` of
    its leaf range. Subtrees that start within the same span form a superblock, so small trees share a task
    and large trees are distributed across many.
    """

    shape: TreeShape
    span: int

    def superblocks(self, df: DataFrame) -> GroupedData:
        """Group rows by the superblock of their ``subtree``."""
        return df.withColumn("superblock", F.expr(f"subtree div {self.span}")).groupBy(
            "superblock"
        )

    def place(self, nodes: DataFrame) -> DataFrame:
        """Add ``subtree``, the position of the first leaf of a node's subtree."""
        return nodes.withColumn(
            "subtree",
            F.col("position") - (F.col("position") - F.col("start")) % self.span,
        )

    def reduce(self, superblock: pd.DataFrame) -> Iterator[_Subtree]:
        """Hash each subtree in a superblock.

        A subtree that covers an entire tree stops at its root. Any other subtree is hashed through all
        ``subtree_levels``, even when only one node remains.
        """
        rows_by_subtree, arity = {}, self.shape.arity
        for row in superblock.sort_values("position").itertuples(index=False):
            rows_by_subtree.setdefault(row.subtree, []).append(row)
        for first_leaf, rows in rows_by_subtree.items():
            levels = [[row.digest for row in rows]]
            min_height = self.shape.subtree_levels * (rows[0].size > self.span)
            while len(children := levels[-1]) > 1 or len(levels) <= min_height:
                levels.append(
                    [
                        _sha256_hex("".join(children[start : start + arity]))
                        for start in range(0, len(children), arity)
                    ]
                )
            yield _Subtree(first_leaf, rows, levels, arity)

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Return the root node of every subtree."""

        def compute_subtree_roots(superblock: pd.DataFrame) -> pd.DataFrame:
            roots = [
                (
                    subtree.first,
                    subtree.rows[0].start,
                    subtree.rows[0].size,
                    subtree.top,
                )
                for subtree in self.reduce(superblock)
            ]
            return pd.DataFrame(roots, columns=_NODE_COLUMNS)

        nodes = nodes.select(_NODE_COLUMNS)
        return checkpointed(
            self.superblocks(self.place(nodes)).applyInPandas(
                compute_subtree_roots, nodes.schema
            )
        )

    def exchange(
        self,
        nodes: DataFrame,
        outer_paths: DataFrame,
        build_row: Callable[..., tuple],
        schema: str,
    ) -> DataFrame:
        """Cogroup nodes with ``outer_paths`` and call ``build_row`` with each node, its subroot and its full path."""
        column_names = [field.split()[0] for field in schema.split(", ")]

        def build_full_paths(
            superblock: pd.DataFrame, outer_paths_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            outer_by_subtree = {
                row.subtree: row for row in outer_paths_pdf.itertuples(index=False)
            }
            results = []
            for subtree in self.reduce(superblock):
                outer = outer_by_subtree[subtree.first]
                results += [
                    build_row(row, outer.subroot, path)
                    for row, path in zip(subtree.rows, subtree.paths(outer.path))
                ]
            return pd.DataFrame(results, columns=column_names, dtype=object)

        return (
            self.superblocks(self.place(nodes))
            .cogroup(self.superblocks(outer_paths))
            .applyInPandas(build_full_paths, schema)
        )


@dataclass(frozen=True)
class _Forest:
    """A set of Merkle trees with each tier's input nodes. A tree reduced to its root is excluded from higher tiers."""

    tiers: list[tuple[_Tier, DataFrame]]
    roots: DataFrame

    @classmethod
    def grow(cls, leaves: DataFrame, max_tree_size: int, shape: TreeShape) -> "_Forest":
        """Build tiers bottom-up until a tree of ``max_tree_size`` leaves is reduced to its root."""
        tiers, roots, nodes = [], [], leaves
        while not tiers or tiers[-1][0].span < max_tree_size:
            tier = _Tier(shape, shape.subtree_width ** (len(tiers) + 1))
            tiers.append((tier, nodes))
            subtree_roots = tier.tops(nodes)
            is_tree_root = F.col("size") <= tier.span
            roots.append(subtree_roots.where(is_tree_root))
            nodes = subtree_roots.where(~is_tree_root)
        return cls(tiers, reduce(DataFrame.union, roots))

    def descend(
        self,
        leaves: DataFrame,
        root_paths: DataFrame,
        build_row: Callable[..., tuple],
        schema: str,
    ) -> DataFrame:
        """Propagate proof paths top-down and call ``build_row`` for every leaf.

        ``root_paths`` must include the ``size`` of each root's tree.
        """
        inner_paths = root_paths.drop("size").limit(0)
        for tier_index, (tier, nodes) in reversed(list(enumerate(self.tiers))):
            min_size = tier.span // tier.shape.subtree_width + 1 if tier_index else 1
            outer_paths = inner_paths.unionByName(
                root_paths.where(F.col("size").between(min_size, tier.span)).drop(
                    "size"
                )
            )
            if tier_index:
                inner_paths = tier.exchange(
                    nodes,
                    outer_paths,
                    lambda row, subroot, path: (row.position, subroot, path),
                    _OUTER_PATH_SCHEMA,
                )
        return tier.exchange(leaves, outer_paths, build_row, schema)


def _compute_leaf_digests(
    docs: DataFrame, columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return checkpointed(
        docs.select(
            F.col("doc_id").cast("bigint"),
            leaf_digest(columns).alias("digest"),
            *extra_columns,
        )
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` commits to every row; it is ``None`` for an empty table."""

    root: str | None
    columns: tuple[str, ...]
    leaves: DataFrame
    sources: DataFrame
    by_source: _Forest
    crown: _Forest

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        columns: Sequence[str] = LEAF_COLUMNS,
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Build a manifest by hashing ``columns`` in a single scan. Other columns are ignored and no text is shuffled.

        Each ``source`` has its own tree, with leaves sorted by ``doc_id``. The subroots, sorted by source in byte
        order, are the leaves of the top-level tree (``crown``). Null sources and ids sort first, ties on id are
        broken by digest, and each duplicate row gets its own leaf. Null and empty values hash differently.
        """
        digests = _compute_leaf_digests(
            docs,
            columns,
            F.col("source").cast("string"),
            F.monotonically_increasing_id().alias("tie"),
        )
        numbered = with_global_row_number(
            digests, ["source", "doc_id", "digest", "tie"], "position"
        )
        source_ranges = numbered.groupBy(F.col("source").alias("name"))
        source_ranges = checkpointed(
            source_ranges.agg(
                F.min("position").alias("start"), F.count("*").alias("size")
            )
        )
        n_sources, max_tree_size = source_ranges.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()
        leaves = numbered.join(
            broadcast_if_small(source_ranges), F.col("source").eqNullSafe(F.col("name"))
        )
        by_source = _Forest.grow(leaves, max_tree_size, shape)

        subroots = by_source.roots.select("start", "digest").join(
            source_ranges, "start"
        )
        subroots = subroots.selectExpr(
            "name AS source", "start AS first_leaf", "size AS n_rows", "digest"
        )
        top_tree_range = {
            "start": F.lit(0).cast("bigint"),
            "size": F.lit(n_sources).cast("bigint"),
        }
        sources = with_global_row_number(
            subroots, ["first_leaf"], "position"
        ).withColumns(top_tree_range)
        top_tree = _Forest.grow(sources, n_sources, shape)
        root = top_tree.roots.agg(F.max("digest")).first()[0]
        return cls(
            root,
            tuple(columns),
            leaves.select("doc_id", *_NODE_COLUMNS),
            sources,
            by_source,
            top_tree,
        )

    def subroots(self) -> DataFrame:
        """Return ``n_rows`` and ``subroot`` per ``source``, to find which sources differ between corpus versions."""
        return self.sources.select("source", "n_rows", F.col("digest").alias("subroot"))

    def proofs(self, replica: DataFrame | None = None) -> DataFrame:
        """Generate an inclusion proof for every row and verify ``replica`` against it.

        Returns ``doc_id``, ``position``, ``leaf``, ``subroot``, ``proof`` and ``root``, plus ``folded_root``, the
        root recomputed from the replica's row with the same id, and ``verified``, whether the two roots match.
        Without a replica, rows are verified against themselves. If the replica has duplicate ids, a row with a
        matching digest is preferred, then the minimum digest. If the id is missing, ``folded_root`` is null.
        """
        empty_path = create_parameter_grid(self.sources.sparkSession).selectExpr(
            "0L AS subtree",
            "string(NULL) AS subroot",
            "cast(array() AS array<string>) AS path",
        )
        subroot_paths = self.crown.descend(
            self.sources.drop("source"),
            empty_path.withColumn("size", F.lit(self.crown.tiers[-1][0].span)),
            lambda row, _, path: (row.first_leaf, row.digest, path, row.n_rows),
            f"{_OUTER_PATH_SCHEMA}, size bigint",
        )

        def build_proof_row(row, subroot: str, proof: list[str]) -> tuple:
            computed_root = row.offered and _apply_proof(row.offered, proof)
            return (
                row.doc_id and int(row.doc_id),
                row.position,
                row.digest,
                subroot,
                proof,
                computed_root,
            )

        # Cast ids to strings, since pandas loses precision on large integers in a column that contains nulls.
        leaves = self._with_offered(replica).withColumn(
            "doc_id", F.col("doc_id").cast("string")
        )
        proofs_df = self.by_source.descend(
            leaves, checkpointed(subroot_paths), build_proof_row, _PROOF_SCHEMA
        )
        root = F.lit(self.root).cast("string")
        return proofs_df.withColumns(
            {"root": root, "verified": F.col("folded_root").eqNullSafe(root)}
        )

    def _with_offered(self, replica: DataFrame | None) -> DataFrame:
        """Return the leaves with an ``offered`` column holding the replica's digest for each leaf."""
        if replica is None:
            return self.leaves.withColumn("offered", F.col("digest"))
        replica_digests = _compute_leaf_digests(replica, self.columns)
        distinct_digests = replica_digests.select(
            F.col("digest").alias("intact")
        ).distinct()
        min_digest_by_id = replica_digests.groupBy(
            F.col("doc_id").alias("offered_id")
        ).agg(F.min("digest").alias("least"))
        return (
            self.leaves.join(
                distinct_digests.hint("merge"),
                F.col("digest") == F.col("intact"),
                "left",
            )
            .join(
                min_digest_by_id.hint("merge"),
                F.col("doc_id").eqNullSafe(F.col("offered_id")),
                "left",
            )
            .select(
                *self.leaves.columns, F.coalesce("intact", "least").alias("offered")
            )
        )
