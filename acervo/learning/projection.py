"""Principal component analysis (PCA) for reducing the dimensionality of a vector collection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName
from acervo.matrices import to_matrix, to_vectors
from acervo.operators.array_sums import sum_arrays
from acervo.storage.table import Table

_MEAN_ROW = -1


@dataclass(frozen=True, eq=False)
class Projection:
    """PCA model with a `mean` vector and orthonormal `axes` as rows, by decreasing variance."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int, n_components: int) -> "Projection":
        """Fit PCA from the stored `vector` column's count, sums and cross-products in one pass."""

        def add_products(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            augmented = np.column_stack(
                [to_matrix(batch["vector"]), np.ones(len(batch))]
            )
            acc += augmented.T @ augmented

        gram_matrix = sum_arrays(
            df.select("vector"), (width + 1, width + 1), add_products
        )
        moments = gram_matrix / max(gram_matrix[-1, -1], 1)
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:n_components].copy())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        matrix = to_matrix(
            Table(spark, path).read().toArrow().sort_by("axis")["values"]
        )
        return cls(matrix[0], matrix[1:])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per component, indexed from 0, with the mean at index -1."""
        values = to_vectors(np.vstack([self.mean, self.axes]))
        arrow_table = pa.table(
            {"axis": np.arange(_MEAN_ROW, len(self.axes)), "values": values}
        )
        Table(spark, path).replace(spark.createDataFrame(arrow_table).coalesce(1))

    def apply(self, vector: ColumnOrName) -> Column:
        """Mean-center a valid vector and project it onto the principal components."""

        @F.arrow_udf("array<float>")
        def project(vectors: pa.Array) -> pa.Array:
            return to_vectors(
                ((to_matrix(vectors) - self.mean) @ self.axes.T).astype(np.float32)
            )

        return project(vector)
