"""Helpers for reading file streams and processing them in micro-batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acervo.storage.folder import Folder
from acervo.storage.scratch import scratch_path
from acervo.storage.table import WriteId

MAX_BATCH_BYTES = 64 << 30
DELIVERIES = 3
# Rows can arrive days late and must still be processed, so state is never evicted. RocksDB keeps
# it on disk instead of the heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, WriteId], None]


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under `path` recursively as a stream with the given schema."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(max_batch_bytes),
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, no matter how late the duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Each Arrow batch is
    deduplicated locally first to avoid shuffling large numbers of duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with `handler`, then return.

    After an interruption, Spark replays the last micro-batch with the same `WriteId`. A handler
    gets exactly-once semantics by passing that ID to every table write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Evaluate the full batch so that its state is committed even if the handler skips it.
        batch_df.persist().count()
        try:
            handler(batch_df, WriteId(query_id, str(batch_id)))
        finally:
            batch_df.unpersist()

    conf = stream.sparkSession.conf
    for key, value in STATE_SETTINGS.items():
        conf.set(key, conf.get(key, None) or value)
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay_as_stream(
    df: DataFrame, num_deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Replay all rows of a stored table as a stream, as in a backfill.

    Rows are distributed round-robin across deliveries, so they arrive out of order. The stream is
    yielded after each delivery; the caller should run its job each time with the same checkpoint.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_path(spark, "feed"))
    assigned_df = df.withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), num_deliveries)
    )
    assigned_df.write.partitionBy("delivery").parquet(f"{folder.path}/waiting")
    partitions = folder.glob("waiting/delivery=*")
    if not partitions:
        df.write.parquet(f"{folder.path}/arrived")
        yield read_feed(spark, f"{folder.path}/arrived", df.schema)
    for partition in partitions:
        folder.rename(f"waiting/{partition}", f"arrived/{partition}")
        yield read_feed(spark, f"{folder.path}/arrived", df.schema)
