"""Evaluate search results against human relevance grades."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.operators.relational import last_per_key

USELESS, HELPS, SETTLES = 0, 1, 2


def latest_grades(grades: DataFrame) -> DataFrame:
    """Return the latest valid `grade` for each `question_id, side, item`."""
    valid = grades.where(
        F.isnotnull("item") & F.col("grade").isin(USELESS, HELPS, SETTLES)
    )
    entries = valid.select("question_id", "side", "item", "grade", "grade_id")
    return last_per_key(entries, ["question_id", "side", "item"], ["grade_id"]).drop(
        "grade_id"
    )


def evaluate_graded(
    questions: DataFrame, results: Mapping[str, DataFrame], grades: DataFrame, k: int
) -> DataFrame:
    """Compute ranking metrics for the top `k` results of each question and side.

    `results` maps each side to a DataFrame of `question_id, rank, item`. An item is relevant if its
    grade is above 0; ungraded results count as irrelevant. `n_relevant` includes relevant items
    that were not retrieved. `reciprocal_rank` uses the first relevant result, and `ndcg` is the
    discounted cumulative gain (DCG) divided by the ideal DCG. Both are null if no item is relevant.
    """
    tagged_results = (
        df.withColumn("side", F.lit(side)) for side, df in results.items()
    )
    hits = reduce(DataFrame.unionByName, tagged_results)
    joined = hits.join(latest_grades(grades), ["question_id", "side", "item"], "full")
    rank, grade = F.col("rank"), F.col("grade")
    totals = joined.groupBy("question_id", "side").agg(
        F.count_if(grade >= HELPS).alias("n_relevant"),
        F.count(rank).alias("n_results"),
        F.count_if(rank.isNotNull() & (grade >= HELPS)).alias("n_found"),
        F.count_if(grade.isNull()).alias("n_ungraded"),
        F.count_if(grade == SETTLES).alias("n_settling"),
        F.max(F.when(grade >= HELPS, 1 / rank)).alias("reciprocal_rank"),
        F.sum(grade / F.log2(rank + 1)).alias("gain"),
    )

    def ideal_gain_at(position: int) -> Column:
        gains = [
            (F.col(name) >= position).cast("int")
            for name in ("n_relevant", "n_settling")
        ]
        return sum(gains) / F.log2(F.lit(position + 1))

    question_sides = questions.select(
        "question_id", F.explode(F.lit(list(results))).alias("side")
    )
    metrics = question_sides.join(totals, question_sides.columns, "left").fillna(0)
    return metrics.select(
        *question_sides.columns,
        "n_relevant",
        "n_results",
        "n_found",
        "n_ungraded",
        F.when(F.col("n_relevant") > 0, F.col("reciprocal_rank")).alias(
            "reciprocal_rank"
        ),
        F.try_divide("gain", sum(map(ideal_gain_at, range(1, k + 1)))).alias("ndcg"),
    )
