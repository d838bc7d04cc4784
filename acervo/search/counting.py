"""Similarity searches that return match counts instead of points."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acervo.matrices import SCORE_DECIMALS
from acervo.search.blocks import BROADCAST_BYTES, scan_all, similarities

_ROUNDING_TOLERANCE = 0.5 * 10**-SCORE_DECIMALS


@dataclass(frozen=True)
class _CloseMatchCounter:
    """Counts matches per query and group; an extra null-group row holds the query's best score."""

    group: str
    min_score: float

    def schema(self, queries: StructType, points: StructType) -> StructType:
        keys = StructType([queries["query_id"]]).add(
            "group", points[self.group].dataType
        )
        return keys.add("n", "long").add("best", "double")

    def match(self, queries: pa.Table, points: pa.Table) -> Iterator[pa.Table]:
        names = ["query_id", "group", "n", "best"]
        groups = points[self.group]
        for block, scores in similarities(queries, points):
            ids = block["query_id"]
            rows, cols = np.nonzero(scores >= self.min_score - _ROUNDING_TOLERANCE)
            matches = [
                ids.take(rows),
                groups.take(cols),
                np.ones_like(rows),
                scores[rows, cols],
            ]
            yield pa.table(matches, names)
            nulls = pa.nulls(len(ids), groups.type)
            yield pa.table(
                [ids, nulls, np.zeros(len(ids), np.int64), scores.max(axis=1)], names
            )

    def combine(self, results: pa.Table) -> pa.Table:
        grouped = results.group_by(["query_id", "group"], use_threads=False)
        totals = grouped.aggregate([("n", "sum"), ("best", "max")])
        renamed = totals.rename_columns({"n_sum": "n", "best_max": "best"})
        return renamed.select(results.column_names)


class _HigherScoreCounter:
    """Counts the points that score above each query's threshold (the `bar` column)."""

    def schema(self, queries: StructType, points: StructType) -> StructType:
        return StructType([queries["query_id"]]).add("n", "long")

    def match(self, queries: pa.Table, points: pa.Table) -> Iterator[pa.Table]:
        for block, scores in similarities(queries, points):
            above_threshold = (
                scores > block["bar"].to_numpy()[:, None] + _ROUNDING_TOLERANCE
            )
            yield pa.table(
                {"query_id": block["query_id"], "n": above_threshold.sum(axis=1)}
            )

    def combine(self, results: pa.Table) -> pa.Table:
        totals = results.group_by("query_id", use_threads=False).aggregate(
            [("n", "sum")]
        )
        return totals.rename_columns({"n_sum": "n"}).select(results.column_names)


def count_close_matches(
    queries: DataFrame,
    points: DataFrame,
    group_col: str,
    min_score: float,
    dimension: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Count the points that score at least `min_score` for each query.

    Returns the match count (`n_points`), the distinct groups among the matches (`n_groups`) and
    the highest score across all points (`best_score`).
    """
    partial_counts = scan_all(
        queries,
        points,
        _CloseMatchCounter(group_col, min_score),
        dimension,
        broadcast_bytes,
    )
    return partial_counts.groupBy("query_id").agg(
        F.sum("n").alias("n_points"),
        F.count_distinct("group").alias("n_groups"),
        F.round(F.max("best"), SCORE_DECIMALS).alias("best_score"),
    )


def count_higher_scoring_points(
    queries: DataFrame,
    points: DataFrame,
    dimension: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `n_better`, the number of points that score above each query's threshold.

    The threshold is the `bar` column, a score rounded to six decimal places.
    """
    partial_counts = scan_all(
        queries, points, _HigherScoreCounter(), dimension, broadcast_bytes
    )
    return partial_counts.groupBy("query_id").agg(F.sum("n").alias("n_better"))
