"""A versioned, file-based table with atomic commits.

Spark's `overwrite` mode deletes before it writes, and `append` duplicates rows when a job is
retried. Here each write goes to a new subdirectory of `data/` and becomes visible only when a
manifest in `_versions/` references it, so the last committed version stays readable after any
failure. Concurrent writers are not supported. Files from earlier runs are never deleted; see
`Table.retired_folders`.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from fnmatch import fnmatch
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acervo.operators.relational import skew_safe_join
from acervo.storage.folder import Folder
from acervo.storage.scratch import Written, observe

MAX_UNCOMPACTED_UPSERTS = 16

_pending_writes_in_run: set[str] = set()


class WriteId(NamedTuple):
    """An idempotency key. A table ignores a retry of the writer's last committed write."""

    writer: str
    token: str


class Part(NamedTuple):
    """The data files of one write. Upserted rows supersede all earlier rows with the same key."""

    location: str
    is_upsert: bool = False


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: its parts, schema and metadata."""

    number: int = 0
    parts: list[Part] = field(default_factory=list)
    fields: list[dict] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    last_writes: dict[str, str] = field(default_factory=dict)

    def has(self, write_id: WriteId | None) -> bool:
        """Return whether `write_id` is its writer's last committed write."""
        return (
            write_id is not None
            and self.last_writes.get(write_id.writer) == write_id.token
        )


@dataclass(frozen=True)
class PendingWrite(Written):
    """Rows written to a table's directory but not visible to readers until committed."""

    location: str


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source with its options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class Table:
    """A versioned table at `path`. If `schema` is given, a missing table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._format = file_format

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given or latest version. Version 0 holds the data files in the table root."""
        number = self._latest_number() if number is None else number
        if number == 0:
            if self.folder.is_file():
                raise NotADirectoryError(
                    f"{self.folder.path} is a file, not a table's folder"
                )
            pattern = f"*.{self._format.name}"
            return TableVersion(
                parts=[Part(pattern)] if self.folder.glob(pattern) else []
            )
        manifest = self.folder.read_json(_version_file(number))
        return TableVersion(
            **manifest | {"parts": [Part(*part) for part in manifest["parts"]]}
        )

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given or latest version. Later writes do not affect the returned DataFrame."""
        version = self.version(number)
        return self.read_parts(version.parts, version)

    def read_parts(self, parts: Sequence[Part], version: TableVersion) -> DataFrame:
        """Read `parts`, applying upserts and matching columns by name to those of `version`."""
        schema = self._declared or StructType.fromJson({"fields": version.fields})
        if not schema.fields:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        base_parts, delta_parts = _split_at_first_upsert(parts)
        if not delta_parts:
            return self._scan(base_parts, schema)
        # Each upsert starts a generation. A row is superseded if a later one upserts its key.
        generation = _generation_of_file(delta_parts)
        base_df = self._scan(base_parts, schema).withColumn("_generation", F.lit(0))
        df = base_df.unionByName(
            self._scan(delta_parts, schema).withColumn("_generation", generation)
        )
        upserted_keys, keys_match = self._upserted_keys(
            delta_parts, schema, version.key
        )
        is_superseded = [*keys_match, F.col("_generation") < F.col("_by")]
        return skew_safe_join(df, upserted_keys, is_superseded, "left_anti").drop(
            "_generation"
        )

    def adopt(self, path: str) -> None:
        """Register external files as part of this table without copying them."""
        current = self.version()
        if any(part.is_upsert for part in current.parts):
            raise ValueError(f"compact {self.folder.path} before it adopts more files")
        self.commit(current, [*current.parts, Part(Folder(self.spark, path).path)])

    def append(self, rows: DataFrame, write_id: WriteId | None = None) -> Written:
        """Append rows. Empty input or a repeated `write_id` leaves the table's data unchanged."""
        return self._add(rows, write_id, is_upsert=False)

    def upsert(self, rows: DataFrame, write_id: WriteId | None = None) -> Written:
        """Upsert `rows` by key. Only `rows` are written; all older matches are dropped on read."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        result = self._add(rows, write_id, is_upsert=True)
        self.fold_upserts()
        return result

    def fold_upserts(self) -> None:
        """Compact the upsert parts into one once they exceed `MAX_UNCOMPACTED_UPSERTS`.

        Base parts are not rewritten. Rows appended between upserts go to a new base part, unless
        their key was also upserted.
        """
        current = self.version()
        base_parts, delta_parts = _split_at_first_upsert(current.parts)
        if sum(part.is_upsert for part in delta_parts) <= MAX_UNCOMPACTED_UPSERTS:
            return
        df = self.read_parts(delta_parts, current)
        if not all(part.is_upsert for part in delta_parts):
            upserted_keys, keys_match = self._upserted_keys(
                delta_parts, df.schema, current.key
            )
            base_parts.append(
                Part(
                    self.draft(
                        skew_safe_join(df, upserted_keys, keys_match, "left_anti")
                    ).location
                )
            )
            df = skew_safe_join(df, upserted_keys, keys_match, "left_semi")
        self.commit(
            current, [*base_parts, Part(self.draft(df).location, is_upsert=True)]
        )

    def replace(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> Written:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        current = self.version()
        pending = self.draft(rows)
        self.commit(
            current,
            [Part(pending.location)],
            pending.rows.schema,
            properties=properties,
        )
        return pending

    def set_properties(self, **properties: Any) -> None:
        """Set table properties (small metadata values) without changing the data."""
        current = self.version()
        self.commit(current, current.parts, properties=properties)

    def compact(self) -> Written:
        """Rewrite the table as a single part so that reads need no join."""
        if any(fnmatch(part.location, "data/*/*=*") for part in self.version().parts):
            raise ValueError(
                f"{self.folder.path} keeps its parts apart and cannot be compacted"
            )
        return self.replace(self.read())

    def draft(
        self, rows: DataFrame, split_by: Sequence[str] = (), **metrics: Column
    ) -> PendingWrite:
        """Write rows to a new directory, partitioned by `split_by`, without committing them."""
        if self._declared:
            rows = rows.select(*self._declared.names, *split_by)
        location = f"data/{uuid.uuid4().hex}"
        observed_df, observation = observe(rows, **metrics)
        writer = observed_df.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.partitionBy(*split_by).save(self._resolve(location))
        _pending_writes_in_run.add(self._resolve(location))
        return PendingWrite(
            self._scan([Part(location)], rows.schema), observation.get, location
        )

    def commit(
        self,
        base: TableVersion,
        parts: Sequence[Part],
        schema: StructType | None = None,
        write_id: WriteId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit `parts` as the version after `base`. `schema` describes the newly added parts.

        Raises `FileExistsError` if another writer has committed since `base` was read.
        """
        inherited_fields = (
            base.fields if not schema or set(parts) & set(base.parts) else []
        )
        fields = {base_field["name"]: base_field for base_field in inherited_fields}
        for new_field in schema.jsonValue()["fields"] if schema else []:
            if (
                fields.setdefault(new_field["name"], new_field)["type"]
                != new_field["type"]
            ):
                raise ValueError(
                    f"column {new_field['name']} has another type in {self.folder.path}"
                )
        version = TableVersion(
            number=base.number + 1,
            parts=list(parts),
            fields=list(fields.values()),
            key=self.key or base.key,
            properties=base.properties | dict(properties or {}),
            last_writes=base.last_writes | dict([write_id] if write_id else []),
        )
        self.folder.create_json(_version_file(version.number), asdict(version))

    def retired_folders(self) -> list[str]:
        """List the data directories not referenced by the latest version, for manual cleanup."""
        referenced = {part.location for part in self.version().parts}
        unreferenced = []
        for folder in {
            f"data/{name}" for name in self.folder.glob("data/*")
        } - referenced:
            partitions = {
                f"{folder}/{name}" for name in self.folder.glob(f"{folder}/*=*")
            }
            unreferenced += (
                partitions - referenced if partitions & referenced else [folder]
            )
        return sorted(map(self._resolve, unreferenced))

    def expire(self, locations: Iterable[str]) -> list[str]:
        """Delete any unreferenced `locations` written by this run and return the deleted paths.

        This breaks DataFrames that read an earlier version. Files from other runs are not deleted.
        """
        unreferenced = set(self.retired_folders())
        expired = []
        for path in map(self._resolve, locations):
            path_and_parent = {path, posixpath.dirname(path)}
            if (
                path_and_parent & unreferenced
                and path_and_parent & _pending_writes_in_run
            ):
                Folder(self.spark, path).remove()
                expired.append(path)
        return expired

    def _add(
        self, rows: DataFrame, write_id: WriteId | None, is_upsert: bool
    ) -> Written:
        current = self.version()
        if current.has(write_id):
            return Written.nothing(rows)
        pending = self.draft(rows)
        if pending.count:
            parts = [*current.parts, Part(pending.location, is_upsert)]
            self.commit(current, parts, pending.rows.schema, write_id)
        elif not (self._declared or current.fields):
            self.commit(current, current.parts, pending.rows.schema)
        return pending

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self._format.name).options(
            **self._format.read_options
        )
        return reader.schema(schema).load(
            [self._resolve(part.location) for part in parts]
        )

    def _upserted_keys(
        self, delta_parts: Sequence[Part], schema: StructType, key: Sequence[str]
    ) -> tuple[DataFrame, list[Column]]:
        """Return each upserted key with its latest generation (`_by`), and the join conditions."""
        upserts = self._scan([part for part in delta_parts if part.is_upsert], schema)
        by_key = upserts.groupBy(*(F.col(name).alias(f"_new_{name}") for name in key))
        keys_match = [F.equal_null(name, f"_new_{name}") for name in key]
        return (
            by_key.agg(F.max(_generation_of_file(delta_parts)).alias("_by")),
            keys_match,
        )

    def _resolve(self, location: str) -> str:
        return location if ":/" in location else f"{self.folder.path}/{location}"

    def _latest_number(self) -> int:
        """Return the latest version number.

        Versions are consecutive from 1, so a binary search avoids listing every manifest.
        """

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _split_at_first_upsert(parts: Sequence[Part]) -> tuple[list[Part], list[Part]]:
    """Split `parts` into base and delta parts at the first upsert that follows another part."""
    split_index = next(
        (i for i, part in enumerate(parts) if i and part.is_upsert), len(parts)
    )
    return list(parts[:split_index]), list(parts[split_index:])


def _generation_of_file(parts: Sequence[Part]) -> Column:
    """Return each row's generation: the number of upserts up to and including its part.

    The part is identified by the parent directory of the row's source file.
    """
    dir_names = (posixpath.basename(part.location) for part in parts)
    generations = json.dumps(
        dict(zip(dir_names, accumulate(int(part.is_upsert) for part in parts)))
    )
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return F.from_json(F.lit(generations), "map<string, int>")[parent_dir]
