"""Means and covariances of labelled feature vectors: the sufficient statistics for a least-squares fit."""

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.workspace import compute_tree_reduce_depth


class Moments(NamedTuple):
    """Summary statistics of the features and the label (last column). ``scatter`` is the centred scatter matrix."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def equivalent_rows(self) -> np.ndarray:
        """Return synthetic rows, two per column, with the same means and covariances as the full dataset."""
        stds = np.where(
            self.lowest != self.highest,
            np.sqrt(np.diag(self.scatter) / self.n_rows),
            0.0,
        )
        scales = np.where(stds > 0, stds, np.inf)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.scatter / self.n_rows / np.outer(scales, scales)
        )
        offsets = (
            eigenvectors * np.sqrt(eigenvalues.clip(0) * len(eigenvalues))
        ).T * stds
        return self.mean.clip(self.lowest, self.highest) + np.vstack(
            [offsets, -offsets]
        )


def _compute_batch_moments(batch: pa.RecordBatch) -> tuple:
    rows = np.column_stack(
        [
            batch["features"].flatten().to_numpy().reshape(len(batch), -1),
            batch["label"].to_numpy(),
        ]
    )
    centred = rows - (mean := rows.mean(axis=0))
    return len(rows), mean, centred.T @ centred, rows.min(axis=0), rows.max(axis=0)


def _merge_moments(first: tuple | None, second: tuple | None) -> tuple | None:
    if first is None or second is None:
        return first or second
    left, right = Moments(*first), Moments(*second)
    n_rows = left.n_rows + right.n_rows
    delta = right.mean - left.mean
    scatter = (
        left.scatter
        + right.scatter
        + np.outer(delta, delta) * (left.n_rows * right.n_rows / n_rows)
    )
    min_max = np.minimum(left.lowest, right.lowest), np.maximum(
        left.highest, right.highest
    )
    return n_rows, left.mean + delta * (right.n_rows / n_rows), scatter, *min_max


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = map(_compute_batch_moments, filter(len, batches))
    if first := next(partials, None):
        yield pa.record_batch(
            {"moments": [pickle.dumps(reduce(_merge_moments, partials, first))]}
        )


_moments_cache: WeakKeyDictionary[DataFrame, Moments] = WeakKeyDictionary()
_moments_locks: WeakKeyDictionary[DataFrame, Lock] = WeakKeyDictionary()
_feature_array_cache: WeakKeyDictionary[DataFrame, Column] = WeakKeyDictionary()


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble double columns into a ``features`` vector column.

    ``compute_moments`` skips the vector conversion when given the exact DataFrame instance returned here.
    """
    dataset = df.withColumn("features", array_to_vector(F.array(*columns)))
    _feature_array_cache[dataset] = F.array(*columns)
    return dataset


def compute_moments(dataset: DataFrame) -> Moments:
    """Compute the moments in a single pass, cached per DataFrame and shared by all fits, including concurrent ones."""
    with _moments_locks.setdefault(dataset, Lock()):
        if dataset not in _moments_cache:
            features = _feature_array_cache.get(dataset, vector_to_array("features"))
            numeric_df = dataset.select(
                features.alias("features"), F.col("label").cast("double")
            )
            partials = numeric_df.mapInArrow(
                _compute_partition_moments, "moments BINARY"
            ).rdd.map(lambda row: pickle.loads(row.moments))
            merged = partials.treeAggregate(
                None,
                _merge_moments,
                _merge_moments,
                compute_tree_reduce_depth(partials),
            )
            _moments_cache[dataset] = (
                Moments(*merged) if merged else Moments(0, *np.empty((4, 0)))
            )
        return _moments_cache[dataset]
