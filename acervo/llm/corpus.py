"""Helpers for reading documents, processing them as Arrow batches and staging intermediate results."""

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName
from acervo.llm.arrays import bounded_slices, sizes_to_offsets
from acervo.llm.workers import tidy_worker
from acervo.operators.relational import repartition_small_input
from acervo.storage.scratch import StagedTable, stage

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staging_lock = threading.Lock()


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_text_columns(
    documents: DataFrame, *extra_columns: ColumnOrName
) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text"), *extra_columns
    )


def split_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Yield batches of about `max_bytes` of text to limit the size of arrays derived from them."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    return bounded_slices(sizes + _ROW_OVERHEAD_BYTES, max_bytes)


def map_text_batches(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    uses: str | None = None,
) -> DataFrame:
    """Apply `batch_fn` to each slice of `texts` and return the resulting columns.

    Workers evict everything cached by earlier tasks except the entry named by `uses`.
    """

    def process_partition(batches: Batches) -> Batches:
        with tidy_worker(uses):
            yield from (
                pa.record_batch(batch_fn(batch))
                for batch in split_batches(batches, max_bytes)
            )

    return repartition_small_input(texts).mapInArrow(process_partition, schema)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Build a binary column by splitting `data` into consecutive rows of `sizes` bytes."""
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def to_lists(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an `array<long>` column by splitting `hashes` into consecutive rows of `counts` values."""
    offsets = pa.array(sizes_to_offsets(counts), pa.int32())
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def stage_with_shuffle_cleanup(
    df: DataFrame, purpose: str, **metrics: Column
) -> StagedTable:
    """Stage `df` and delete its shuffle files as soon as the write completes.

    Spark otherwise keeps shuffle files until garbage collection, so an operator's peak disk usage
    would be the sum over all its steps instead of that of the largest step.
    """
    conf = df.sparkSession.conf
    with _staging_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return stage(df, purpose, **metrics)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `excluded` (a null-safe anti join)."""
    ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return documents.join(
        ids, documents["doc_id"].eqNullSafe(ids["unwanted_id"]), "left_anti"
    )
