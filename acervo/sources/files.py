"""Export, list and read documents stored as individual files.

Spark's file sources skip empty files and names that start with a dot or an underscore, which drops
documents. They also cannot read only the paths selected by a join. Tasks therefore list and read
files through Arrow filesystems, which support local and mounted disks, HDFS, S3 and GCS.
"""

import os
import posixpath
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from acervo.functions.paths import file_name, has_suffix
from acervo.functions.text import decode_utf8_or_empty
from acervo.storage.folder import Folder
from acervo.storage.scratch import stage

MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 4095
FAN_OUT_LEVELS = 2
FILES_IN_MEMORY = 256
REMOTE_THREADS = 16
NAMES_IN_MEMORY = 10_000
FILES_PER_TASK = 20_000
BYTES_PER_TASK = 128 << 20

_ENTRY_DDL = (
    "blob_path string, is_folder boolean, n_bytes bigint, modified_at timestamp"
)
_ENTRY_TYPE = pa.struct(
    [
        ("blob_path", pa.string()),
        ("is_folder", pa.bool_()),
        ("n_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)

Batches = Iterator[pa.RecordBatch]


def export_files(blobs: DataFrame, root: str, flat: bool = False) -> DataFrame:
    """Write each row's `content` to its `blob_path` under `root`; null produces an empty file.

    Returns `blob_path, reason` for rejected rows: paths that escape the root, are too long,
    conflict with another path's parent folder, or are nested when `flat` is set. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    uri = Folder(blobs.sparkSession, root).uri
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    checked = blobs.select(
        "blob_path",
        content.alias("content"),
        _path_rejection_reason(uri, flat).alias("reason"),
    )
    if not flat:
        folders = _parent_folders(checked.where(F.isnull("reason")))
        checked = checked.join(
            folders.withColumn("clash", F.lit("is_folder")), "blob_path", "left"
        )
        checked = checked.withColumn("reason", F.coalesce("reason", "clash")).drop(
            "clash"
        )

    def write_partition(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)

        def write_file(row: dict) -> None:
            target = f"{base}/{row['blob_path']}"
            filesystem.create_dir(posixpath.dirname(target))
            with filesystem.open_output_stream(target, compression=None) as stream:
                stream.write(row["content"])

        with _file_mapper(filesystem) as map_files:
            for batch in batches:
                list(
                    map_files(
                        write_file, batch.filter(batch["reason"].is_null()).to_pylist()
                    )
                )
                yield batch.filter(batch["reason"].is_valid()).select(
                    ["blob_path", "reason"]
                )

    return stage(
        checked.mapInArrow(write_partition, "blob_path string, reason string"),
        "unexported",
    ).rows


def scan_file_manifest(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    suffix: str = "",
    recursive: bool = True,
) -> DataFrame:
    """List files under `root` as `blob_path, file_name, n_bytes, modified_at` without reading them.

    `blob_path` is relative to `root` and must match `prefix` and the case-insensitive `suffix`.
    The top levels are listed breadth-first, then their subfolders are distributed across tasks and
    walked recursively. Local listings are streamed in batches, and the file size lookups, which
    dominate the cost, are distributed across all tasks. The result is repartitioned for reading
    based on file count and total size.
    """
    uri = Folder(spark, root).uri
    parallelism = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).select(
        F.lit(posixpath.dirname(prefix)).alias("blob_path"),
        F.lit(True).alias("is_folder"),
        F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    )
    for level in range(FAN_OUT_LEVELS + 1 if recursive else 1):
        entries = _expand_folders(entries, uri, to_any_depth=level == FAN_OUT_LEVELS)
        entries = entries.where(F.col("blob_path").startswith(prefix))
        entries = entries.repartition(parallelism, "blob_path")
    files = _fill_file_metadata(
        entries.where(~F.col("is_folder") & has_suffix("blob_path", suffix)), uri
    )
    staged = stage(files, "manifest", n_bytes=F.zeroifnull(F.sum("n_bytes")))
    n_partitions = max(
        staged.count // FILES_PER_TASK, staged.metrics["n_bytes"] // BYTES_PER_TASK
    )
    return staged.rows.repartition(max(parallelism, n_partitions), "blob_path").select(
        "blob_path", file_name("blob_path").alias("file_name"), "n_bytes", "modified_at"
    )


def read_files(manifest: DataFrame, root: str) -> DataFrame:
    """Read each `blob_path` into a `content` column, which is null for unreadable files.

    Filter or join the manifest first, since only the remaining paths are opened.
    """
    uri = Folder(manifest.sparkSession, root).uri

    def read_partition(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        with _file_mapper(filesystem) as map_files:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(FILES_IN_MEMORY):
                    paths = [
                        f"{base}/{path}" for path in chunk["blob_path"].to_pylist()
                    ]
                    contents = list(map_files(partial(_try_read, filesystem), paths))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    schema = StructType([*manifest.schema, StructField("content", BinaryType())])
    return manifest.mapInArrow(read_partition, schema)


def scan_whole_text(manifest: DataFrame, root: str) -> DataFrame:
    """Read each file into a `text` column, which is empty for unreadable files or invalid UTF-8."""
    return (
        read_files(manifest, root)
        .withColumn("text", decode_utf8_or_empty("content"))
        .drop("content")
    )


def scan_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read top-level `.json` files in `folder`, unparsed, as `source_file, modified_at, raw_json`."""
    manifest = scan_file_manifest(spark, folder, recursive=False)
    documents = scan_whole_text(
        manifest.where(F.col("file_name").endswith(".json")), folder
    )
    return documents.select(
        F.col("file_name").alias("source_file"),
        "modified_at",
        F.col("text").alias("raw_json"),
    )


def _path_rejection_reason(uri: str, flat: bool) -> Column:
    path = F.col("blob_path")
    segments = F.split("blob_path", "/")
    is_invalid = F.exists(
        segments, lambda name: name.isin("", ".", "..")
    ) | path.contains("\0")
    has_long_name = F.exists(
        segments, lambda name: F.octet_length(name) > MAX_NAME_BYTES
    )
    return (
        F.when(path.isNull() | is_invalid, "invalid_path")
        .when(
            has_long_name | (F.octet_length(path) + len(uri) > MAX_PATH_BYTES),
            "too_long",
        )
        .when(F.lit(flat) & path.contains("/"), "nested")
    )


def _parent_folders(files: DataFrame) -> DataFrame:
    depth = F.size(F.split("blob_path", "/"))
    levels = files.where(depth > 1).withColumn(
        "level", F.explode(F.sequence(F.lit(1), depth - 1))
    )
    return levels.selectExpr(
        "substring_index(blob_path, '/', level) AS blob_path"
    ).distinct()


def _expand_folders(entries: DataFrame, uri: str, to_any_depth: bool) -> DataFrame:
    """Replace each folder in `entries` with its contents."""

    def list_entries(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        base = base.rstrip("/") + "/"
        walk = (
            _walk_local
            if _is_local_filesystem(filesystem)
            else partial(_walk_remote, filesystem)
        )
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder).cast(pa.schema(_ENTRY_TYPE))
            for folder in batch["blob_path"].filter(is_folder).to_pylist():
                for page in batched(walk(base + folder, to_any_depth), NAMES_IN_MEMORY):
                    yield _to_entry_batch(
                        [(path.removeprefix(base), *rest) for path, *rest in page]
                    )

    return entries.mapInArrow(list_entries, _ENTRY_DDL)


def _walk_local(folder: str, to_any_depth: bool) -> Iterator[tuple]:
    """Lazily yield local entries in OS order, without sizes or modification times."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(folder) as entries:
        for entry in entries:
            if to_any_depth and entry.is_dir():
                yield from _walk_local(entry.path, to_any_depth)
            else:
                yield entry.path, entry.is_dir(), None, None


def _walk_remote(
    filesystem: fs.FileSystem, folder: str, to_any_depth: bool
) -> Iterator[tuple]:
    """Yield remote entries, listing a whole folder at a time because Arrow has no pagination."""
    for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if to_any_depth and not info.is_file:
            yield from _walk_remote(filesystem, info.path, to_any_depth)
        else:
            yield info.path, not info.is_file, info.size, info.mtime


def _fill_file_metadata(files: DataFrame, uri: str) -> DataFrame:
    """Look up missing sizes and modification times, dropping files that no longer exist."""

    def stat_files(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["n_bytes"].is_valid()).cast(pa.schema(_ENTRY_TYPE))
            paths = batch["blob_path"].filter(batch["n_bytes"].is_null()).to_pylist()
            infos = zip(
                paths, filesystem.get_file_info([f"{base}/{path}" for path in paths])
            )
            yield _to_entry_batch(
                [(path, False, i.size, i.mtime) for path, i in infos if i.is_file]
            )

    return files.mapInArrow(stat_files, _ENTRY_DDL)


def _to_entry_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))


def _is_local_filesystem(filesystem: fs.FileSystem) -> bool:
    return isinstance(filesystem, fs.LocalFileSystem)


@contextmanager
def _file_mapper(filesystem: fs.FileSystem) -> Iterator[Callable]:
    """Yield a thread pool's `map` to overlap remote I/O, or the built-in `map` for local files."""
    with ThreadPoolExecutor(REMOTE_THREADS) as pool:
        yield map if _is_local_filesystem(filesystem) else pool.map


def _try_read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        return None
