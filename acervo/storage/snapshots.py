"""The gold layer: full snapshots of the embedded tickets, keyed by timestamp in epoch seconds."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acervo import schemas
from acervo.storage.scratch import Written
from acervo.storage.table import Part, Table


class SnapshotStore:
    """A table with one partition per snapshot. Snapshots may have different columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def names(self) -> list[int]:
        """Return the `snapshot_ts` of every stored snapshot, oldest first."""
        return sorted(_parse_snapshot_ts(part) for part in self.table.version().parts)

    def location(self, snapshot_ts: int) -> str | None:
        """Return a snapshot's directory relative to the store. Each save uses a new directory."""
        parts = self.table.version().parts
        return next(
            (
                part.location
                for part in parts
                if _parse_snapshot_ts(part) == snapshot_ts
            ),
            None,
        )

    def scan(self, timestamps: Collection[int] | None = None) -> DataFrame:
        """Read all snapshots, or only those in `timestamps`, as one DataFrame.

        Columns are matched by name and are null where a snapshot lacks them. Duplicates are kept.
        """
        version = self.table.version()
        if not version.fields:
            return self.table.spark.createDataFrame([], schemas.TICKET_SNAPSHOTS)
        parts = [
            part
            for part in version.parts
            if timestamps is None or _parse_snapshot_ts(part) in timestamps
        ]
        return self.table.read_parts(parts, version)

    def save(self, rows: DataFrame, snapshot_ts: int, **metrics: Column) -> Written:
        """Save `rows` as a snapshot, overwriting only a snapshot with the same timestamp."""
        snapshot_df = rows.select(
            F.lit(snapshot_ts).cast("bigint").alias("snapshot_ts"), "*"
        )
        parts, result = self._write(snapshot_df, **metrics)
        self._commit(parts, result.rows.schema, drop=[snapshot_ts])
        return result

    def save_all(
        self, rows: DataFrame, optional: Sequence[str] = (), drop: Collection[int] = ()
    ) -> None:
        """Save every snapshot in `rows` and remove those in `drop`, in one atomic commit.

        Each snapshot omits the `optional` columns that are entirely null in it. Snapshots with
        the same columns are written by one job.
        """
        parts: dict[int, Part] = {}
        for group_df in _split_by_columns(rows, optional) if optional else [rows]:
            parts |= self._write(group_df)[0]
        self._commit(parts, rows.schema.toNullable(), drop)

    def _write(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[dict[int, Part], Written]:
        output_df = rows.withColumn("snapshot", F.col("snapshot_ts"))
        pending = self.table.draft(output_df, split_by=["snapshot"], **metrics)
        partitions = self.table.folder.glob(f"{pending.location}/snapshot=*")
        parts = [Part(f"{pending.location}/{partition}") for partition in partitions]
        result = Written(pending.rows.drop("snapshot"), pending.metrics)
        return {_parse_snapshot_ts(part): part for part in parts}, result

    def _commit(
        self, added: Mapping[int, Part], schema: StructType, drop: Collection[int]
    ) -> None:
        base = self.table.version()
        existing = {_parse_snapshot_ts(part): part for part in base.parts}
        parts = {ts: part for ts, part in existing.items() if ts not in drop} | dict(
            added
        )
        self.table.commit(base, [parts[ts] for ts in sorted(parts)], schema)


def _parse_snapshot_ts(part: Part) -> int:
    return int(part.location.rpartition("=")[2])


def _split_by_columns(rows: DataFrame, optional: Sequence[str]) -> list[DataFrame]:
    """Group snapshots by their all-null optional columns and drop those columns from each group."""
    non_null_counts = rows.groupBy("snapshot_ts").agg(
        *(F.count(name).alias(name) for name in optional)
    )
    groups = defaultdict(list)
    for snapshot in non_null_counts.collect():
        groups[tuple(name for name in optional if not snapshot[name])].append(
            snapshot.snapshot_ts
        )
    in_group = F.col("snapshot_ts").isin
    return [
        rows.where(in_group(timestamps)).drop(*null_cols)
        for null_cols, timestamps in groups.items()
    ]
