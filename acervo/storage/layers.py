"""Tables of the help-centre pipeline: bronze, silver, control ledger and warehouse."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo import schemas
from acervo.storage.folder import Folder
from acervo.storage.scratch import Written
from acervo.storage.table import FileFormat, Table, WriteId

HTML_TYPE = "text/html"
TEXT_TYPE = "text/plain; charset=utf-8"
FILE_CONNECTORS = {"avro", "csv", "json", "orc", "parquet", "xml"}

_CSV_DIALECT = {
    "header": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LEDGER_CSV = FileFormat(
    "csv",
    # With the default `nullValue`, the reader also parses quoted empty strings as null.
    # A sentinel that never occurs in the data makes only unquoted empty fields null.
    read_options=_CSV_DIALECT
    | {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex},
    # Multiline CSV files are not splittable, so cap the number of records per file.
    write_options=_CSV_DIALECT
    | {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": "2000000",
    },
)


def index_pages(spark: SparkSession, path: str) -> Table:
    """Return the table of all portal index page fetches, including failures."""
    return Table(spark, path, schemas.INDEX_PAGES)


def bronze_layer(spark: SparkSession, path: str) -> Table:
    """Return the table of downloaded pages, with one row per blob."""
    return Table(spark, path, schemas.BRONZE_LAYER, key=["blob_path"])


def failed_downloads(spark: SparkSession, bronze_path: str) -> Table:
    """Return the table with the latest failure for each page that ever failed to download."""
    path = f"{bronze_path}/failed_downloads"
    return Table(spark, path, schemas.FAILED_DOWNLOADS, key=["blob_path"])


def failed_visits(spark: SparkSession, bronze_path: str) -> Table:
    """Return the table of index pages that the latest crawl could not use, with their status."""
    return Table(spark, f"{bronze_path}/failed_visits")


def silver_layer(spark: SparkSession, path: str) -> Table:
    """Return the table of article texts and manual uploads, with one row per blob."""
    return Table(spark, path, schemas.SILVER_LAYER, key=["blob_path"])


def control_ledger(spark: SparkSession, path: str) -> Table:
    """Return the table listing the names of enriched files, stored as CSV with a header."""
    return Table(spark, path, schemas.CONTROL_LEDGER, file_format=LEDGER_CSV)


def warehouse(spark: SparkSession, path: str) -> Table:
    """Return the table with the label, vector and preview of each enriched document."""
    return Table(spark, path, schemas.WAREHOUSE_ROWS, key=["blob_path"])


def extracted_texts(silver_df: DataFrame) -> DataFrame:
    """Select `blob_path, source_path, text` for the silver blobs that have a source page."""
    text = F.col("content").cast("string").alias("text")
    return silver_df.where(F.isnotnull("source_path")).select(
        "blob_path", "source_path", text
    )


def with_blob_metadata(
    rows: DataFrame, content_type: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add `content_type` and `updated_at` columns. The timestamp defaults to the current time."""
    updated_at = F.lit(timestamp) if timestamp else F.current_timestamp()
    return rows.withColumns(
        {"content_type": F.lit(content_type), "updated_at": updated_at}
    )


def sink_layer_blobs(rows: DataFrame, layer: Table, content_type: str) -> Written:
    """Append documents to a layer, including empty ones so that they count as processed."""
    return layer.append(with_blob_metadata(rows, content_type))


def scan_control_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the control ledger. A missing ledger reads as empty; a corrupt one raises an error."""
    return control_ledger(spark, path).read()


def sink_control_ledger(
    documents: DataFrame,
    ledger: Table,
    processed_at: datetime | Column,
    write_id: WriteId | None = None,
) -> Written:
    """Append one ledger row per document with its name, label and processing timestamp."""
    return ledger.append(
        documents.withColumn("processed_at", F.lit(processed_at)), write_id
    )


def sink_warehouse_append(
    rows: DataFrame,
    load_id: str,
    path: str | None = None,
    connector: str = "parquet",
    **options: str,
) -> None:
    """Append one load to an external warehouse through any Spark connector. Errors propagate.

    File connectors are idempotent: each load is published as the partition `load_id=...` with a
    single rename, and is skipped if that partition exists. Other connectors receive `load_id` as a
    column, which the warehouse can use to detect duplicate loads.
    """
    if connector not in FILE_CONNECTORS:
        load_df = rows.withColumn("load_id", F.lit(load_id))
        load_df.write.format(connector).options(**options).mode("append").save(path)
        return
    if path is None:
        raise ValueError(f"the connector {connector} needs a path")
    folder = Folder(rows.sparkSession, path)
    partition = f"load_id={load_id}"
    if not folder.exists(partition):
        # Readers skip directories whose name starts with an underscore.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        rows.write.format(connector).options(**options).save(
            f"{folder.path}/{staging_dir}"
        )
        folder.rename(staging_dir, partition)
