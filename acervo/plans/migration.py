"""Migrate a live collection to another encoder while it continues to receive writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder, encode
from acervo.functions.vectors import is_valid_vector
from acervo.operators.points import (
    CONTENT_KEY,
    latest_writes,
    payload_content,
    rejected_vectors,
    most_common_dim,
)
from acervo.operators.relational import repartition_small_input
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage.collection import Collection
from acervo.storage.table import WriteId


def migrate_collection(
    spark: SparkSession,
    collections_path: str,
    name: str,
    encoder: Encoder,
    pending_writes: DataFrame | None = None,
) -> Outcome:
    """Re-encode every point's content into a new collection, and cut over once it is complete.

    The new collection is built alongside the old one, which stays readable and writable. It then
    catches up: first with concurrent writes to the old one, then with `pending_writes`, which are
    validated on their old vectors. An interruption before the cutover changes no live point.
    A point without content is encoded as an empty string, so no points are lost.
    """
    live = Collection(spark, collections_path, name)
    old_dim, synced_version = live.dimension(), live.table.version()
    old_points = live.table.read(synced_version.number)
    new_dim = most_common_dim(_reencode(old_points.limit(1), encoder)) or encoder.width
    target = live.successor().create_if_missing(new_dim)
    n_migrated = target.upsert(
        _reencode(repartition_small_input(old_points, "id"), encoder)
    ).count

    n_caught_up = 0
    while (latest_version := live.table.version()).number > synced_version.number:
        new_parts = [
            part for part in latest_version.parts if part not in synced_version.parts
        ]
        n_caught_up += target.upsert(
            _reencode(live.table.read_parts(new_parts, latest_version), encoder)
        ).count
        synced_version = latest_version
    if pending_writes is not None:
        invalid_writes = rejected_vectors(pending_writes, "vector", old_dim).distinct()
        live.quarantine.append(
            invalid_writes, WriteId("migration", str(synced_version.number))
        )
        valid_writes = latest_writes(
            pending_writes.where(is_valid_vector("vector", old_dim))
        )
        n_caught_up += target.upsert(_reencode(valid_writes, encoder)).count

    live.switch_to(target, synced_version)
    report = {"migrated": n_migrated, "caught_up": n_caught_up, "dimension": new_dim}
    return finish_job("migrate collection", live.points(), **report)


def _reencode(points: DataFrame, encoder: Encoder) -> DataFrame:
    """Recompute `vector` from each point's payload content.

    The payload is a JSON string for upserted points and a map for points built from snapshots.
    """
    is_json = dict(points.dtypes)["payload"] == "string"
    content = payload_content("payload") if is_json else F.col("payload")[CONTENT_KEY]
    return points.withColumn("vector", encode(F.coalesce(content, F.lit("")), encoder))
