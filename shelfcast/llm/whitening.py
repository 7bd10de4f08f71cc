"""PCA whitening of embeddings: centre them, project onto the principal components and scale to unit variance.

Spark aggregates the covariance matrix over all distinct vectors. Only that matrix, whose size depends on the
dimension and not the row count, is collected to the driver; ``eigenvectors`` decomposes it in mixed precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.eigenvectors import compute_eigenpairs
from shelfcast.llm.model_files import load_model_fields, save_model_fields
from shelfcast.workspace import checkpointed

# Components with variance below this fraction of the largest are rounding noise, which scaling would amplify.
_MIN_VARIANCE = 1e-12
# Larger values could overflow the sum of squares.
_MAX_ABS_VALUE = 1e140


def _as_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < _MAX_ABS_VALUE)


def _to_numpy_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension sums (``totals``) and population covariance of a set of vectors."""

    count: int
    totals: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, count: int, dimension: int) -> "Moments":
        """Compute the moments of ``count`` rows of ``vector`` in two passes, centring first for numerical stability."""
        if not count * dimension:
            return cls(count, np.zeros(dimension), np.zeros((dimension, dimension)))

        def sum_matrices(df: DataFrame, n_rows: int) -> np.ndarray:
            cells = (
                df.select("row", F.posexplode("vector"))
                .groupBy("row", "pos")
                .agg(F.sum("col").alias("total"))
            )
            totals = cells.toArrow().sort_by(
                [("row", "ascending"), ("pos", "ascending")]
            )["total"]
            return totals.to_numpy().reshape(n_rows, dimension)

        totals = sum_matrices(vectors.withColumn("row", F.lit(0)), 1)[0]

        def compute_partition_scatter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((dimension, dimension))
            for batch in batches:
                centred = _to_numpy_matrix(batch["vector"], dimension) - totals / count
                scatter += centred.T @ centred
            yield pa.record_batch(
                {"row": np.arange(dimension), "vector": list(scatter)}
            )

        partials = vectors.select("vector").mapInArrow(
            compute_partition_scatter, "row bigint, vector array<double>"
        )
        return cls(count, totals, sum_matrices(partials, dimension) / count)


@dataclass(frozen=True)
class FitList:
    """Valid vectors for fitting, deduplicated so that duplicates do not bias the components. Checkpointed for reuse."""

    vectors: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> "FitList":
        """Select distinct vectors, dropping any that are null, empty, or contain null, NaN or a magnitude >= 1e140.

        If lengths differ, only vectors of the most common length are kept, with ties going to the shortest.
        """
        valid_df = df.select(_as_double_array(column).alias("vector")).filter(
            _is_valid_vector(F.col("vector"))
        )
        distinct_df = checkpointed(valid_df.distinct())
        dimension_counts = distinct_df.groupBy(
            F.size("vector").alias("dimension")
        ).count()
        dimension, count = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        return cls(distinct_df.filter(F.size("vector") == dimension), count, dimension)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors that sum to ``totals``.

    ``components`` holds one component per column, ordered by descending ``variances``.
    """

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, fit_list: FitList, n_components: int | None = None) -> "Whitening":
        """Fit the top ``n_components`` components (all by default), dropping those with negligible variance.

        Fewer than two vectors therefore yield no components. Components with equal variance form an
        arbitrary basis of their eigenspace.
        """
        moments = Moments.of(fit_list.vectors, fit_list.count, fit_list.dimension)
        variances, components = compute_eigenpairs(moments.covariance)
        top_idx = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
            :n_components
        ]
        return cls(
            moments.count,
            moments.totals,
            components[:, top_idx],
            variances[top_idx],
            moments.covariance.trace(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``."""
        fields = load_model_fields(spark, path, cls)
        totals = np.array(fields["totals"])
        variances = np.array(fields["variances"])
        components = np.reshape(fields["components"], (len(totals), len(variances)))
        return cls(
            fields["count"], totals, components, variances, fields["total_variance"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file."""
        save_model_fields(spark, path, type(self), **vars(self))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add the whitened vector as ``output_col``, dropping rows whose vector is invalid or has the wrong dimension.

        An existing column with that name is overwritten. Duplicate rows are preserved, and empty input gives
        empty output. Does not shuffle.
        """
        dimension, n_components = self.components.shape
        projection_bc = df.sparkSession.sparkContext.broadcast(
            self.components / np.sqrt(self.variances)
        )
        mean = self.totals / max(self.count, 1)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            whitened = (
                _to_numpy_matrix(vectors, dimension) - mean
            ) @ projection_bc.value
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * n_components, whitened.ravel()
            )

        vector = _as_double_array(input_col)
        return df.filter(
            _is_valid_vector(vector) & (F.size(vector) == dimension)
        ).withColumn(output_col, project(vector))

    def identity_error(self, fit_list: FitList) -> float:
        """Return the maximum absolute difference between the covariance of all whitened vectors and the identity.

        On the training vectors this is rounding error. On new embeddings it measures drift.
        """
        if fit_list.dimension != len(self.totals):
            raise ValueError(
                f"The model has {len(self.totals)} dimensions and the vectors {fit_list.dimension}."
            )
        whitened_df = checkpointed(self.transform(fit_list.vectors, "vector", "vector"))
        covariance = Moments.of(
            whitened_df, fit_list.count, len(self.variances)
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
