"""Named vector collections with a fixed dimension and cosine distance."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.vectors import is_valid_vector
from acervo.storage.scratch import Written
from acervo.storage.table import Part, Table, TableVersion, WriteId


class CollectionInfo(NamedTuple):
    name: str
    dimension: int
    distance: str = "cosine"


class Collection:
    """A table of points, each with an `id`, a `vector` and optional payload columns.

    A write containing an invalid vector or a dimension mismatch fails without changing the
    collection, so jobs move such rows to `quarantine` first.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name
        self.table = Table(spark, f"{root}/{name}", key=["id"])
        self.quarantine = Table(spark, f"{root}/{name}/quarantine")

    def info(self) -> CollectionInfo | None:
        """Return the name, dimension and distance metric, or None if the collection is missing."""
        metadata = self.table.version().properties.get("collection")
        return CollectionInfo(**metadata) if metadata else None

    def dimension(self) -> int:
        info = self.info()
        if info is None:
            raise FileNotFoundError(f"there is no collection {self.name}")
        return info.dimension

    def is_empty(self) -> bool:
        return not self.table.version().parts

    def points(self) -> DataFrame:
        return self.table.read()

    def create_if_missing(self, dimension: int) -> "Collection":
        """Create an empty collection if none exists. The first write defines its schema."""
        if self.info() is None:
            self.table.set_properties(**self._properties(dimension))
        return self

    def recreate(self, points: DataFrame, dimension: int) -> Written:
        """Atomically replace all points. Empty input leaves the collection unchanged."""
        base = self.table.version()
        staged = self.table.draft(self._checked(points, dimension))
        if staged.count:
            parts = [Part(staged.location)]
            properties = self._properties(dimension)
            self.table.commit(base, parts, staged.rows.schema, properties=properties)
        return staged

    def upsert(self, points: DataFrame, write_id: WriteId | None = None) -> Written:
        """Upsert by `id`, replacing existing rows in full. IDs in `points` must be unique."""
        return self.table.upsert(self._checked(points, self.dimension()), write_id)

    def successor(self) -> "Collection":
        """Return an empty staging collection of the same name in a subfolder hidden from readers."""
        root = f"{self.table.folder.path}/successors/{uuid.uuid4().hex}"
        return Collection(self.table.spark, root, self.name)

    def switch_to(self, successor: "Collection", base: TableVersion) -> None:
        """Atomically switch to the successor's points and dimension without copying data.

        Raises `FileExistsError` if this collection has been written to since version `base`.
        """
        version = successor.table.version()
        prefix = successor.table.folder.path.removeprefix(f"{self.table.folder.path}/")
        parts = [
            Part(f"{prefix}/{location}", is_upsert)
            for location, is_upsert in version.parts
        ]
        self.table.commit(
            base, parts, successor.points().schema, properties=version.properties
        )

    def _checked(self, points: DataFrame, dimension: int) -> DataFrame:
        error = F.raise_error(
            f"collection {self.name} takes {dimension} finite values a point"
        )
        vector = F.when(
            is_valid_vector("vector", dimension), F.col("vector")
        ).otherwise(error)
        return points.withColumn("vector", vector)

    def _properties(self, dimension: int) -> dict:
        return {"collection": CollectionInfo(self.name, dimension)._asdict()}
