"""Detect likely label errors using out-of-fold predictions on document embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.model_io import LEGISLATION, SYSTEM
from acervo.functions.text import md5_digit
from acervo.matrices import (
    to_normalized_matrix,
    sum_by_group,
    to_matrix,
    normalize_rows,
)
from acervo.operators.array_sums import sum_arrays
from acervo.storage.scratch import stage

FOLDS = 4
_MIN_VARIANCE = 1e-12


def audit_labels(documents_df: DataFrame, width: int) -> DataFrame:
    """Return `blob_path, fold, label, p_legislacao, suspect` for each document with a valid label.

    Each fold is scored by a linear discriminant fitted on the other folds. The models need only
    sums per fold and label, so they are all fitted in the same two passes.
    """
    labelled_df = documents_df.where(
        F.col("classification").isin(LEGISLATION, SYSTEM)
    ).select(
        "blob_path",
        (md5_digit("blob_path") % FOLDS).alias("fold"),
        F.col("classification").alias("label"),
        "vector",
    )
    staged_df = stage(labelled_df, "audit").rows
    is_legislation = F.col("label") == LEGISLATION
    group_key = (2 * F.col("fold") + is_legislation.cast("int")).alias("group")
    weights, intercepts = _fit_discriminants(
        staged_df.select(group_key, "vector"), width
    )

    @F.arrow_udf("double")
    def predict_proba(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        log_odds = normalize_rows(to_matrix(vectors)) @ weights.T + intercepts
        out_of_fold_log_odds = log_odds[np.arange(len(folds)), np.asarray(folds)]
        return pa.array(0.5 + 0.5 * np.tanh(out_of_fold_log_odds / 2))

    scored_df = staged_df.withColumn(
        "p_legislacao", predict_proba("vector", "fold")
    ).drop("vector")
    margin = F.col("p_legislacao") - 0.5
    return scored_df.withColumn(
        "suspect", F.when(is_legislation, margin < 0).otherwise(margin > 0)
    )


def _fit_discriminants(df: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit log-odds weights and an intercept per fold; zero if the training data lacks a class.

    The discriminant direction is the difference between the class means. The slope is the inverse
    of the within-class variance along that direction.
    """

    def add_vectors(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        groups, counts, sums = sum_by_group(
            np.asarray(batch["group"]), to_normalized_matrix(batch)
        )
        acc[groups] += np.column_stack([sums, counts])

    fold_sums = sum_arrays(df, (2 * FOLDS, width + 1), add_vectors).reshape(
        FOLDS, 2, -1
    )
    train_sums = fold_sums.sum(axis=0) - fold_sums
    counts = train_sums[:, :, -1]
    means = train_sums[:, :, :-1] / np.maximum(counts, 1)[:, :, None]
    directions = (means[:, 1] - means[:, 0]) * counts.all(axis=1)[:, None]
    projected_means = np.einsum("flw,fw->lf", means, directions)

    def add_deviations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        folds, labels = np.divmod(np.asarray(batch["group"]), 2)
        deviations = (
            to_normalized_matrix(batch) @ directions.T - projected_means[labels]
        )
        acc += (deviations**2 * (folds[:, None] != np.arange(FOLDS))).sum(axis=0)

    variances = sum_arrays(df, (1, FOLDS), add_deviations)[0] / np.maximum(
        counts.sum(axis=1), 1
    )
    slopes = 1 / np.maximum(variances, _MIN_VARIANCE)
    return directions * slopes[:, None], -projected_means.mean(axis=0) * slopes
