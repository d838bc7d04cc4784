"""Build and update vector collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.vectors import is_valid_vector
from acervo.operators.numbering import number_rows
from acervo.operators.points import (
    build_points,
    latest_writes,
    rejected_vectors,
    valid_vector_dim,
    vector_rejection_reason,
)
from acervo.operators.snapshots import ROW_ORDER
from acervo.operators.warehouse import deduplicate_documents, with_valid_vector
from acervo.plans.outcome import Outcome, finish_job
from acervo.schemas import DOCUMENT_DIM
from acervo.storage.collection import Collection
from acervo.storage.scratch import stage
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import WriteId

# The two pipelines use different models, so their vectors never share a collection.
TICKET_COLLECTION = "tickets"
DOCUMENT_COLLECTION = "documents"


def rebuild_ticket_collection(
    spark: SparkSession,
    snapshots_path: str,
    collections_path: str,
    name: str = TICKET_COLLECTION,
) -> Outcome:
    """Recreate a collection from all the snapshots stored at `snapshots_path`."""
    snapshots = SnapshotStore(spark, snapshots_path).scan()
    return recreate_collection(snapshots, Collection(spark, collections_path, name))


def recreate_collection(snapshots: DataFrame, collection: Collection) -> Outcome:
    """Assign point ids to the snapshot rows and overwrite the collection with them.

    The first valid vector sets the dimension. Rows with an invalid vector or a different dimension
    are quarantined. If no row is valid, the existing collection is left unchanged.
    """
    shapes = snapshots.select(
        *ROW_ORDER,
        valid_vector_dim("embeddings").alias("width"),
        vector_rejection_reason("embeddings").alias("reason"),
    )
    shapes = stage(shapes, "vector-shapes").rows
    first_valid = shapes.where(F.isnotnull("width")).orderBy(*ROW_ORDER).first()
    dim = first_valid and first_valid["width"]
    matches_dim = F.isnotnull("width") & F.col("width").eqNullSafe(dim)
    rejected = collection.quarantine.replace(shapes.where(~matches_dim))
    points = build_points(snapshots, shapes.where(matches_dim).select(*ROW_ORDER))
    written = collection.recreate(points, dim)
    report = {"points": written.count, "dimension": dim, "rejected": rejected.count}
    return finish_job("rebuild collection", written.rows, **report)


def build_document_collection(
    warehouse: DataFrame,
    collections_path: str,
    name: str = DOCUMENT_COLLECTION,
    dim: int = DOCUMENT_DIM,
) -> Outcome:
    """Publish one point per document, with ids assigned in path order."""
    collection = Collection(warehouse.sparkSession, collections_path, name)
    flagged = with_valid_vector(warehouse, dim).withColumn(
        "usable", F.isnotnull("vector")
    )
    staged = stage(flagged.drop("vector"), "documents").rows
    rejected = collection.quarantine.replace(staged.where("NOT usable").drop("usable"))
    valid = staged.where("usable").drop("usable")
    ids = number_rows(valid.select("blob_path").distinct(), ["blob_path"])
    vector = F.from_json("embedding_json", "array<float>").alias("vector")
    deduplicated = deduplicate_documents(valid).join(ids, "blob_path")
    points = deduplicated.select(
        "id", "blob_path", "classification", "text_preview", vector
    )
    written = collection.recreate(points, dim)
    return finish_job(
        "publish documents", written.rows, points=written.count, rejected=rejected.count
    )


def upsert_points(writes: DataFrame, collection: Collection, batch_id: str) -> Outcome:
    """Upsert a batch of point writes into a collection, keeping the latest write for each id.

    Writes without a valid vector of the collection's dimension are quarantined. The job is
    idempotent per `batch_id`: a retry completes an interrupted batch and has no other effect.
    """
    dim = collection.dimension()
    write_id = WriteId("upserts", batch_id)
    invalid_writes = rejected_vectors(writes, "vector", dim).dropDuplicates(
        ["upsert_id"]
    )
    rejected = collection.quarantine.append(invalid_writes, write_id)
    written = collection.upsert(
        latest_writes(writes.where(is_valid_vector("vector", dim))), write_id
    )
    return finish_job(
        "upsert points", written.rows, points=written.count, rejected=rejected.count
    )
