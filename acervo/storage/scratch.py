"""Staging of intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
import weakref
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acervo.storage.folder import Folder

_roots: weakref.WeakKeyDictionary[SparkContext, str] = weakref.WeakKeyDictionary()


@dataclass(frozen=True)
class Written:
    """The result of a write: a DataFrame over the written files and the observed metrics."""

    rows: DataFrame
    metrics: dict[str, object]

    @staticmethod
    def nothing(df: DataFrame) -> "Written":
        """Return an empty result with the schema of `df`, representing a skipped write."""
        return Written(df.limit(0), {"rows": 0})

    @property
    def count(self) -> int:
        return self.metrics["rows"]


@dataclass(frozen=True)
class StagedTable(Written):
    """A DataFrame materialised in its own scratch table."""

    _folder: Folder

    def release(self) -> None:
        """Delete the staged files to free space early. `rows` cannot be read afterwards."""
        self._folder.remove()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _roots:
        _roots[sc] = Folder(spark, _shared_folder(spark)).make_temporary_child("acervo")
    return f"{_roots[sc]}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, prefix: str, **metrics: Column) -> StagedTable:
    """Materialise `rows` in a scratch table, computing the `metrics` aggregates during the write.

    This truncates the lineage in a way that survives executor loss, so downstream actions do not
    repeat downloads and model calls. It also gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return StagedTable(staged_df, observation.get, Folder(spark, path))


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and `metrics` on the next write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
