"""PCA whitening: centre embeddings, project them onto their principal components and scale each to unit variance.

Spark makes two passes, summing the vectors and then the outer products of the centred vectors, which avoids
catastrophic cancellation when the mean is large. The driver only collects the covariance matrix, whose size depends on
the dimensionality alone. ``qdwh`` computes its eigenvectors, and the transform is broadcast to avoid a shuffle.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from filingforge.llm.arrays import matrix_to_list_array, sizes_to_offsets
from filingforge.llm.frames import as_column
from filingforge.llm.qdwh import descending_eigenpairs

# Bounds driver memory and broadcast size: the covariance matrix takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096

# Components below this explained variance ratio are indistinguishable from rounding error.
MIN_VARIANCE_RATIO = 1e-12


class MeanStats(NamedTuple):
    """Vector ``count`` and per-dimension ``sums``. The sums are exact for integer vectors."""

    count: int
    sums: list[int] | list[float]

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """Centre the non-null ``vectors``. For integers, subtract the mean's integer part first to avoid rounding."""
        matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, len(self.sums))
        if matrix.dtype.kind != "i" or not isinstance(self.sums[0], int):
            return matrix - np.array([total / self.count for total in self.sums])
        quotients, remainders = np.array(
            [divmod(total, self.count) for total in self.sums]
        ).T
        float_diffs = np.subtract(matrix, quotients, dtype=float)
        return (
            np.where(np.abs(float_diffs) < 2.0**62, matrix - quotients, float_diffs)
            - remainders / self.count
        )


class WhiteningModel(NamedTuple):
    """A fitted whitening transform. ``components`` has one unit-norm column per entry of ``variances`` (descending)."""

    centre: MeanStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and all its entries are finite. Never returns null."""
    is_finite = forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf"))
    return coalesce((array_size(vector) > 0) & is_finite, lit(False))


def compute_moments(
    df: DataFrame, vector: Column | str = "embedding"
) -> tuple[MeanStats, np.ndarray]:
    """Compute the mean statistics and population covariance of the valid vectors. Scans ``df`` twice.

    Only vectors of the most common length are included, with ties broken by the shortest length.
    """
    vectors = df.select(as_column(vector).alias("vector")).filter(
        is_valid_vector("vector")
    )
    mean_stats = _compute_mean_stats(vectors)
    dims = len(mean_stats.sums)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dims, dims))
        for batch in batches:
            deviations = mean_stats.deviations(batch["vector"])
            products += deviations.T @ deviations
        if products.any():
            yield pa.record_batch(
                [np.arange(dims), matrix_to_list_array(products)], ["row", "products"]
            )

    covariance = np.zeros((dims, dims))
    if mean_stats.count:
        partial_sums = vectors.filter(size("vector") == dims).mapInArrow(
            sum_outer_products, "row LONG, products ARRAY<DOUBLE>"
        )
        lower_triangle = partial_sums.selectExpr(
            "row", "posexplode(products) AS (column, product)"
        ).filter("column <= row")
        sums = lower_triangle.groupBy("row", "column").agg(F.sum("product")).toArrow()
        row, column, product = (values.to_numpy() for values in sums.columns)
        covariance[row, column] = covariance[column, row] = product / mean_stats.count
    return mean_stats, covariance


def fit_whitening(
    df: DataFrame, vector: Column | str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` components (default: all) on the vectors that ``compute_moments`` includes.

    Every row is counted, so deduplicate first to keep duplicates from biasing the fit. Zero-variance directions cannot
    be scaled and are dropped: n vectors yield at most n - 1 components, and empty input yields none. Components with
    equal variance form an arbitrary orthonormal basis of their subspace. Other columns are ignored.

    Raises:
        ValueError: if the dimensionality exceeds ``MAX_DIMENSIONS`` or the variance overflows a double.
    """
    mean_stats, covariance = compute_moments(df, vector)
    total_variance = float(covariance.trace())
    if not np.isfinite(total_variance):
        raise ValueError(
            "the vectors' variance exceeds the range of a double; scale them down"
        )
    top_eigenpairs = islice(descending_eigenpairs(covariance), num_components)
    eigenpairs = [
        (variance, axis)
        for variance, axis in top_eigenpairs
        if variance > MIN_VARIANCE_RATIO * total_variance
    ]
    axes = np.array([axis for _, axis in eigenpairs]).reshape(
        len(eigenpairs), len(covariance)
    )
    return WhiteningModel(
        mean_stats,
        axes.T,
        np.array([variance for variance, _ in eigenpairs]),
        total_variance,
    )


def whiten(spark: SparkSession, vector: Column | str, model: WhiteningModel) -> Column:
    """Apply the whitening transform. Returns null if a vector is invalid or its length does not match the model."""
    dims, num_components = model.components.shape
    broadcast_model = spark.sparkContext.broadcast(
        (*model.centre, model.components / np.sqrt(model.variances))
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        count, sums, whitening_matrix = broadcast_model.value
        is_null = vectors.is_null()
        whitened = (
            MeanStats(count, sums).deviations(vectors) @ whitening_matrix
            if dims
            else np.empty(0)
        )
        offsets = (
            sizes_to_offsets(~is_null.to_numpy(zero_copy_only=False)) * num_components
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), whitened.ravel(), mask=is_null
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return whiten_udf.asNondeterministic()(
        when(is_valid_vector(vector) & (array_size(vector) == dims), as_column(vector))
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector: Column | str = "embedding"
) -> float:
    """Whiten ``df`` and return the maximum absolute difference between its covariance and the identity matrix."""
    _, covariance = compute_moments(df, whiten(df.sparkSession, vector, model))
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _compute_mean_stats(vectors: DataFrame) -> MeanStats:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.selectExpr(
        "size(vector) AS dims", "posexplode(vector) AS (dim, entry)"
    )
    total = F.sum(col("entry").cast("decimal(38, 0)" if is_integral else "double"))
    sums = entries.groupBy("dims", "dim").agg(
        F.count("*").alias("vectors"), total.alias("total")
    )
    top_rows = sums.orderBy(desc("vectors"), "dims", "dim").take(MAX_DIMENSIONS)
    if not top_rows:
        return MeanStats(0, [])
    if top_rows[0].dims > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {top_rows[0].dims} dimensions exceed the limit of {MAX_DIMENSIONS}"
        )
    return MeanStats(
        top_rows[0].vectors,
        [
            int(row.total) if is_integral else row.total
            for row in top_rows[: top_rows[0].dims]
        ],
    )
