"""Maintenance jobs for the ledger, warehouse and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.operators.ledger import latest_ledger_entries
from acervo.operators.snapshots import mark_superseded
from acervo.operators.warehouse import plan_vector_repairs, replacement_vectors
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage import layers
from acervo.storage.scratch import stage
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import Table

FULL_SNAPSHOTS_TO_KEEP = 3


def compact_ledger(spark: SparkSession, ledger_path: str) -> Outcome:
    """Compact the ledger to the latest entry per file name. Pending documents are unaffected."""
    ledger = layers.control_ledger(spark, ledger_path)
    latest = latest_ledger_entries(ledger.read())
    return finish_job("compact ledger", latest, lines=ledger.replace(latest).count)


def compact_table(spark: SparkSession, path: str) -> Outcome:
    """Compact a layer, warehouse or collection into one part after many appends and upserts."""
    table = Table(spark, path)
    written = table.compact()
    return finish_job(
        "compact table",
        written.rows,
        n_rows=written.count,
        retired=table.retired_folders(),
    )


def repair_fallback_vectors(responses: DataFrame, warehouse_path: str) -> Outcome:
    """Replace zero and malformed vectors with those from newer successful model calls.

    Paths that still need a model call are written to the `needs_embedding` table under the
    warehouse path. Only rows for repaired paths are upserted.
    """
    spark = responses.sparkSession
    warehouse = layers.warehouse(spark, warehouse_path)
    existing = warehouse.read()
    replacements = stage(replacement_vectors(existing, responses), "replacements").rows
    repairable = replacements.where(F.isnotnull("fresh"))
    affected = plan_vector_repairs(
        existing.join(repairable, "blob_path", "left_semi"), repairable
    )
    new_json = F.when(F.col("action") == "repaired", F.to_json("embedding"))
    updated = affected.withColumn(
        "embedding_json", F.coalesce(new_json, "embedding_json")
    )
    backlog = Table(spark, f"{warehouse_path}/needs_embedding")
    return finish_job(
        "repair vectors",
        plan_vector_repairs(existing, repairable),
        rewritten=warehouse.upsert(updated).count,
        still_broken=backlog.replace(
            replacements.where(F.isnull("fresh")).drop("fresh")
        ).count,
    )


def prune_snapshots(
    spark: SparkSession,
    snapshots_path: str,
    n_full_snapshots: int = FULL_SNAPSHOTS_TO_KEEP,
    expire: bool = False,
) -> Outcome:
    """Drop rows whose file appears in a later snapshot, except in the latest `n_full_snapshots`.

    Only snapshots with superseded rows are rewritten or removed, in a single commit. With `expire`,
    their old folders are deleted after the commit if this run wrote them. Folders from earlier runs
    may still have readers, so they are reported as `retired` for manual deletion.
    """
    store = SnapshotStore(spark, snapshots_path)
    before, timestamps = store.scan(), store.names()
    older = store.scan(timestamps[: max(len(timestamps) - n_full_snapshots, 0)])
    superseded = mark_superseded(older, among=before).where("superseded")
    to_prune = [
        row.snapshot_ts for row in superseded.select("snapshot_ts").distinct().collect()
    ]
    old_folders = [store.location(snapshot_ts) for snapshot_ts in to_prune]
    if to_prune:
        flagged = mark_superseded(store.scan(to_prune), among=before)
        store.save_all(
            flagged.where(~F.col("superseded")).drop("superseded"), drop=to_prune
        )
    row_counts = (
        before.select("snapshot_ts", F.lit(True).alias("is_before"))
        .union(store.scan().select("snapshot_ts", F.lit(False)))
        .groupBy("snapshot_ts")
        .agg(
            F.count_if("is_before").alias("n_before"),
            F.count_if(~F.col("is_before")).alias("n_after"),
        )
    )
    staged_counts = stage(row_counts, "snapshot-sizes").rows
    expired = store.table.expire(old_folders) if expire else []
    report = {
        "pruned": len(to_prune),
        "expired": expired,
        "retired": store.table.retired_folders(),
    }
    return finish_job("prune snapshots", staged_counts, **report)
