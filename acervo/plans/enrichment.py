"""Classify and embed silver documents into the warehouse, tracking progress in the ledger."""

import posixpath
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.models import DocumentModels
from acervo.functions.text import decode_utf8_or_empty
from acervo.operators.enrich import enrich_documents
from acervo.operators.incremental import (
    anti_join_processed,
    edited_documents,
    missed_documents,
    text_files,
)
from acervo.operators.profile import stage_counts
from acervo.operators.warehouse import project_warehouse_rows
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage import layers
from acervo.storage.scratch import Written, stage
from acervo.storage.table import Part, WriteId

Publisher = Callable[[DataFrame, str], None]

# Model calls take far longer than reads, so the task count is based on the number of documents.
MIN_DOCUMENTS_PER_TASK = 32
MAX_DOCUMENTS_PER_TASK = 10_000


class EnrichmentJob:
    """Writes to the warehouse and the ledger exactly once, without a cross-table transaction.

    The models run once, while the warehouse rows are written. The commit that publishes those rows
    also records them as the last load, and ledger entries are copied from that load under its own
    write id. Every run begins by retrying that copy, which is a no-op if it already completed.

    `publish` sends each load, including backfills and refreshes, to an external warehouse before
    it is recorded in the ledger. A restart may resend it with the same id. With `retry_failures`,
    documents for which a model failed stay pending instead of being loaded with a fallback.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_path: str,
        warehouse_path: str,
        models: DocumentModels,
        publish: Publisher | None = None,
        retry_failures: bool = False,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        self.ledger = layers.control_ledger(spark, ledger_path)
        self.warehouse = layers.warehouse(spark, warehouse_path)
        self._models = models
        self._publish = publish
        self._retry_failures = retry_failures
        self._clock = clock

    def run(self, silver: DataFrame) -> Outcome:
        """Enrich the text files that are not in the ledger and return the appended rows."""
        result = self.load_pending(silver)
        self.record_last_load()
        return result

    def load_pending(self, silver: DataFrame) -> Outcome:
        """Load the pending documents into the warehouse (the first of a run's two writes)."""
        self.record_last_load()
        files = text_files(silver).select("blob_path", "file_name")
        ledger_entries = self.ledger.read()
        counts = dict(
            stage_counts({"ledgered": ledger_entries, "listed": files}).collect()
        )
        pending = stage(
            anti_join_processed(files, ledger_entries).select("blob_path"), "pending"
        )
        loaded = self.load(silver, pending)
        counts |= {"pending": pending.count, "written": loaded.count}
        return finish_job("enrich", loaded.rows, **counts)

    def load(
        self, silver: DataFrame, selected: Written, write_id: WriteId | None = None
    ) -> Written:
        """Enrich the blobs at the `selected` paths and append them as the last load."""
        return self._commit_load(silver, selected, self._clock(), write_id=write_id)

    def record_last_load(self, timestamps: DataFrame | None = None) -> None:
        """Publish the last warehouse load and record its rows in the ledger (the second write).

        An entry's `processed_at` is never earlier than its path's `updated_at` in `timestamps`, so
        that clock skew does not make the file look edited again on the next run.
        """
        version = self.warehouse.version()
        last_load = version.properties.get("last_load")
        write_id = last_load and WriteId("enrichment", last_load["location"])
        if not last_load or (ledger_version := self.ledger.version()).has(write_id):
            return
        loaded = self.warehouse.read_parts([Part(last_load["location"])], version)
        if self._publish:
            self._publish(loaded, posixpath.basename(last_load["location"]))
        if not last_load["processed_at"]:
            self.ledger.commit(ledger_version, ledger_version.parts, write_id=write_id)
            return
        processed_at = F.lit(datetime.fromisoformat(last_load["processed_at"]))
        if timestamps is not None:
            loaded = loaded.join(timestamps, "blob_path")
            processed_at = F.greatest(processed_at, "updated_at")
        layers.sink_control_ledger(loaded, self.ledger, processed_at, write_id)

    def backfill(self, silver: DataFrame) -> Outcome:
        """Load the documents marked as processed but missing from the warehouse.

        Returns the loaded rows with the `reason` each was missed. Their file names are already in
        the ledger, so no entries are added.
        """
        self.record_last_load()
        not_loaded = missed_documents(silver, self.ledger.read(), self.warehouse.read())
        missed = stage(not_loaded, "missed")
        loaded = self._commit_load(silver, missed, processed_at=None)
        self.record_last_load()
        with_reason = loaded.rows.join(missed.rows, "blob_path")
        return finish_job("backfill", with_reason, written=loaded.count)

    def refresh_edited(
        self, silver: DataFrame, run_ts: datetime | None = None
    ) -> Outcome:
        """Re-enrich and upsert the files edited since they were processed.

        `run_ts` is recorded as the processing time and defaults to the current time.
        """
        self.record_last_load()
        edited = stage(edited_documents(silver, self.ledger.read()), "edited")
        old_counts = (
            self.warehouse.read()
            .groupBy("blob_path")
            .agg(F.count("*").alias("n_replaced"))
        )
        upserted = self._commit_load(
            silver, edited, run_ts or self._clock(), is_upsert=True
        )
        self.record_last_load(edited.rows)
        self.warehouse.fold_upserts()
        with_counts = upserted.rows.join(old_counts, "blob_path", "left").fillna(
            {"n_replaced": 0}
        )
        return finish_job("refresh edited", with_counts, written=upserted.count)

    def _commit_load(
        self,
        silver: DataFrame,
        selected: Written,
        processed_at: datetime | None,
        is_upsert: bool = False,
        write_id: WriteId | None = None,
    ) -> Written:
        if not selected.count:
            return Written.nothing(self.warehouse.read())
        base_version = self.warehouse.version()
        draft = self.warehouse.draft(self._enrich(silver, selected))
        if draft.count:
            timestamp = processed_at and processed_at.isoformat()
            properties = {
                "last_load": {"location": draft.location, "processed_at": timestamp}
            }
            parts = [*base_version.parts, Part(draft.location, is_upsert)]
            self.warehouse.commit(
                base_version, parts, draft.rows.schema, write_id, properties
            )
        return draft

    def _enrich(self, silver: DataFrame, selected: Written) -> DataFrame:
        paths = selected.rows.select("blob_path")
        parallelism = silver.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(parallelism, selected.count // MIN_DOCUMENTS_PER_TASK),
            selected.count // MAX_DOCUMENTS_PER_TASK + 1,
        )
        blobs = text_files(silver).join(paths, "blob_path", "left_semi")
        documents = blobs.repartition(n_partitions, "blob_path").select(
            "blob_path", "file_name", decode_utf8_or_empty("content").alias("text")
        )
        enriched = enrich_documents(documents, self._models.asked_only_about(paths))
        if self._retry_failures:
            enriched = enriched.where(
                ~F.col("label_failed") & ~F.col("embedding_failed")
            )
        return project_warehouse_rows(enriched)


def enrich_to_warehouse(
    spark: SparkSession,
    silver_path: str,
    ledger_path: str,
    warehouse_path: str,
    models: DocumentModels,
) -> Outcome:
    """Run the enrichment job once over a stored silver layer."""
    job = EnrichmentJob(spark, ledger_path, warehouse_path, models)
    return job.run(layers.silver_layer(spark, silver_path).read())
