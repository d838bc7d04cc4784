"""Queries that profile, compare and prune the stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.operators import profile, snapshots
from acervo.plans import upkeep
from acervo.queries.workspace import Workspace
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import Table

BY_SNAPSHOT = ["snapshot_ts"]


def passage_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count and mean passage length per snapshot."""
    return profile.text_length_stats(
        _load_snapshots(spark, data_dir), "texto", BY_SNAPSHOT
    )


def preview_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated previews of the first three passages in each snapshot."""
    previews = profile.preview_texts(
        _load_snapshots(spark, data_dir), "texto", ["source_file"], BY_SNAPSHOT
    )
    return previews.select("snapshot_ts", "rank", "source_file", "preview")


def embedding_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return embedding dimensions and counts of invalid and zero vectors per snapshot."""
    return profile.embedding_shape(
        _load_snapshots(spark, data_dir), "embeddings", BY_SNAPSHOT
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure centroid drift between consecutive snapshots to detect encoder changes."""
    return snapshots.embedding_drift(_load_snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots."""
    return snapshots.snapshot_diff(_load_snapshots(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each snapshot with its own schema, then read them all back as one table."""
    workspace = Workspace(spark, data_dir)
    store = SnapshotStore(spark, workspace.location("gold"))
    store.save_all(workspace["ticket_snapshots"], optional=["channel"])
    return _replace_vector_with_dim(store.scan())


def latest_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row per ticket to a table and return it with version history stats."""
    workspace = Workspace(spark, data_dir)
    latest = snapshots.latest_ticket_versions(workspace["ticket_snapshots"])
    written = Table(spark, workspace.location("latest")).replace(latest)
    return _replace_vector_with_dim(written.rows).drop("channel")


def prune_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune superseded rows from old snapshots; return per-snapshot row counts before and after."""
    store = Workspace(spark, data_dir).seed_snapshots()
    return upkeep.prune_snapshots(spark, store, expire=True).rows


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir)["ticket_snapshots"]


def _replace_vector_with_dim(df: DataFrame) -> DataFrame:
    with_dims = df.withColumn("embeddings", F.array_size("embeddings"))
    return with_dims.withColumnRenamed("embeddings", "dim")
