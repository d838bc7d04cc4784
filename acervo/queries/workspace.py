"""Scratch workspace with tables seeded from the input data."""

from pyspark.sql import DataFrame, SparkSession

from acervo.backends.models import DocumentModels
from acervo.backends.transports import RecordedTransport
from acervo.operators.tickets import valid_tickets, read_tickets
from acervo.sources.tables import Tables
from acervo.storage import layers
from acervo.storage.scratch import scratch_path
from acervo.storage.snapshots import SnapshotStore


class Workspace(Tables):
    """Input tables plus a fresh scratch directory for one job's output.

    The `seed_*` methods populate a table in that directory and return its location. Parquet inputs
    are registered in place, not copied.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._root = scratch_path(spark, "workspace")

    def location(self, name: str) -> str:
        return f"{self._root}/{name}"

    def passages(self) -> DataFrame:
        """Parse and render the current ticket files, keeping those that produce a passage."""
        return valid_tickets(read_tickets(self["ticket_files"]))

    def web(self) -> RecordedTransport:
        return RecordedTransport(self["fetch_replies"])

    def recorded_models(self) -> DocumentModels:
        return DocumentModels.recorded(self["model_replies"])

    def seed_visits(self) -> str:
        layers.index_pages(self.spark, self.location("visits")).adopt(
            self.path("index_pages")
        )
        return self.location("visits")

    def seed_bronze(self) -> str:
        layers.bronze_layer(self.spark, self.location("bronze")).adopt(
            self.path("bronze_blobs")
        )
        return self.location("bronze")

    def seed_silver(self) -> str:
        layers.silver_layer(self.spark, self.location("silver")).adopt(
            self.path("silver_blobs")
        )
        return self.location("silver")

    def seed_warehouse(self) -> str:
        layers.warehouse(self.spark, self.location("warehouse")).adopt(
            self.path("warehouse_rows")
        )
        return self.location("warehouse")

    def seed_ledger(self) -> str:
        layers.control_ledger(self.spark, self.location("ledger")).append(
            self["control_ledger"]
        )
        return self.location("ledger")

    def seed_snapshots(self) -> str:
        SnapshotStore(self.spark, self.location("gold")).save_all(
            self["ticket_snapshots"]
        )
        return self.location("gold")
