"""Jobs that build passage embedding snapshots and a vector collection from ticket summaries."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder
from acervo.operators import tickets
from acervo.operators.enrich import embed_corpus
from acervo.operators.profile import mean_length
from acervo.operators.snapshots import plan_incremental_snapshot, union_snapshots
from acervo.plans.collections import TICKET_COLLECTION, rebuild_ticket_collection
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage.scratch import stage
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import Table


def ticket_quarantine(spark: SparkSession, snapshots_path: str) -> Table:
    """Return the table of files rejected in the latest run, with their raw text and the reason."""
    return Table(spark, f"{snapshots_path}/quarantine")


def quarantine_bad_tickets(files: DataFrame, snapshots_path: str) -> Outcome:
    """Quarantine invalid files without writing a snapshot, so they can be re-summarised first."""
    rejected = tickets.rejected_tickets(tickets.parse_tool_call_arguments(files))
    written = ticket_quarantine(files.sparkSession, snapshots_path).replace(rejected)
    return finish_job("quarantine tickets", written.rows, quarantined=written.count)


def gold_snapshot(
    files: DataFrame,
    snapshots_path: str,
    encoder: Encoder,
    snapshot_ts: int | None = None,
) -> Outcome:
    """Render and embed all ticket files into a snapshot keyed by run time in epoch seconds."""
    passages, n_quarantined = _quarantine_rejects(
        tickets.read_tickets(files), snapshots_path
    )
    embedded = embed_corpus(passages, encoder, "texto")
    return _save_snapshot(embedded, snapshots_path, snapshot_ts, n_quarantined)


def incremental_snapshot(
    files: DataFrame,
    snapshots_path: str,
    encoder: Encoder,
    snapshot_ts: int | None = None,
) -> Outcome:
    """Like `gold_snapshot`, but reuse the rows of files unchanged since their last snapshot.

    The `action` column marks each row as 'new', 'redone' or 'reused'.
    """
    history = SnapshotStore(files.sparkSession, snapshots_path).scan()
    is_reused = F.col("action") == "reused"
    planned = tickets.read_tickets(
        plan_incremental_snapshot(files, history, encoder.width)
    )
    merged = planned.withColumns(
        {
            "fault": F.when(~is_reused, F.col("fault")),
            "texto": F.coalesce("stored.texto", "texto"),
            "embeddings": F.col("stored.embeddings"),
        }
    )
    passages, n_quarantined = _quarantine_rejects(
        merged, snapshots_path, "action", "embeddings"
    )
    embedded = embed_corpus(passages.where(~is_reused), encoder, "texto")
    snapshot = union_snapshots(embedded, passages.where(is_reused))
    return _save_snapshot(snapshot, snapshots_path, snapshot_ts, n_quarantined)


def refresh_ticket_index(
    files: DataFrame,
    snapshots_path: str,
    collections_path: str,
    encoder: Encoder,
    snapshot_ts: int | None = None,
    collection_name: str = TICKET_COLLECTION,
) -> Outcome:
    """Save a new snapshot, then rebuild the collection from all snapshots.

    An in-progress refresh is checkpointed in the snapshot store. A restart resumes it with the
    same snapshot timestamp and skips the first stage if the snapshot was already committed.
    """
    spark = files.sparkSession
    store = SnapshotStore(spark, snapshots_path)
    checkpoint = store.table.version().properties.get("unfinished_refresh")
    if not checkpoint or snapshot_ts not in (None, checkpoint["snapshot_ts"]):
        snapshot_ts = _resolve_snapshot_ts(snapshot_ts)
        checkpoint = {
            "snapshot_ts": snapshot_ts,
            "replaces": store.location(snapshot_ts),
        }
        store.table.set_properties(unfinished_refresh=checkpoint)
    report = {}
    if store.location(checkpoint["snapshot_ts"]) == checkpoint["replaces"]:
        report = gold_snapshot(
            files, snapshots_path, encoder, checkpoint["snapshot_ts"]
        ).report
    rebuilt = rebuild_ticket_collection(
        spark, snapshots_path, collections_path, collection_name
    )
    store.table.set_properties(unfinished_refresh=None)
    return Outcome(rebuilt.rows, report | rebuilt.report)


def _quarantine_rejects(
    parsed: DataFrame, snapshots_path: str, *extra_cols: str
) -> tuple[DataFrame, int]:
    """Read the files once, quarantine rejects, and return the valid rows and the reject count."""
    projected = parsed.select(
        "source_file",
        "custom_id",
        tickets.channel().alias("channel"),
        tickets.top_level_entries().alias("top_level"),
        "texto",
        *extra_cols,
        "fault",
        F.when(F.isnotnull("fault"), F.col("raw_json")).alias("raw_json"),
    )
    staged = stage(projected, "tickets").rows
    quarantine = ticket_quarantine(parsed.sparkSession, snapshots_path)
    rejected = quarantine.replace(tickets.rejected_tickets(staged))
    return tickets.valid_tickets(staged).drop("fault", "raw_json"), rejected.count


def _save_snapshot(
    df: DataFrame, snapshots_path: str, snapshot_ts: int | None, n_quarantined: int
) -> Outcome:
    written = SnapshotStore(df.sparkSession, snapshots_path).save(
        df,
        _resolve_snapshot_ts(snapshot_ts),
        mean_chars=mean_length("texto"),
        width=F.max(F.size("embeddings")),
    )
    return finish_job(
        "snapshot",
        written.rows,
        passages=written.count,
        mean_chars=written.metrics["mean_chars"],
        width=written.metrics["width"],
        quarantined=n_quarantined,
    )


def _resolve_snapshot_ts(snapshot_ts: int | None) -> int:
    return int(time.time()) if snapshot_ts is None else snapshot_ts
