"""Detection of new, changed and missing files for incremental processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.paths import (
    HTML_SUFFIX,
    TEXT_SUFFIX,
    file_name,
    has_suffix,
    silver_target_path,
)
from acervo.operators.relational import first_per_key, skew_safe_join


def html_pages(bronze: DataFrame) -> DataFrame:
    """Filter the bronze layer to HTML files."""
    return bronze.where(has_suffix("blob_path", HTML_SUFFIX))


def text_files(silver: DataFrame) -> DataFrame:
    """Filter the silver layer to text files and add `file_name`."""
    files = silver.where(has_suffix("blob_path", TEXT_SUFFIX))
    return files.withColumn("file_name", file_name("blob_path"))


def anti_join_processed(
    files: DataFrame, ledger: DataFrame, join_key: str = "file_name"
) -> DataFrame:
    """Return the files whose `join_key` is not in the ledger. Null ledger keys never match."""
    return skew_safe_join(
        files, ledger.select(join_key).distinct(), join_key, "left_anti"
    )


def skip_existing_outputs(
    candidates: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str],
    path: str = "blob_path",
) -> DataFrame:
    """Return the first candidate for each target `path` that is not already in `existing`."""
    return first_per_key(candidates, [path], order_by).join(
        existing.select(path), path, "left_anti"
    )


def extraction_candidates(bronze: DataFrame) -> DataFrame:
    """Map each bronze page (`source_path`) to its target silver path (`blob_path`)."""
    return html_pages(bronze).select(
        silver_target_path("blob_path").alias("blob_path"),
        F.col("blob_path").alias("source_path"),
        F.col("updated_at").alias("source_updated_at"),
        "html",
    )


def missed_documents(
    silver: DataFrame, ledger: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Find text files whose name is in the ledger but whose path is not in the warehouse.

    The `reason` is 'namesake' if another file with the same name was loaded, otherwise 'lost'.
    """
    file_flags = ledger.select("file_name", F.lit(True).alias("ledgered")).unionByName(
        warehouse.select("file_name", F.lit(True).alias("loaded")),
        allowMissingColumns=True,
    )
    processed = (
        file_flags.groupBy("file_name")
        .agg(F.max("ledgered").alias("ledgered"), F.max("loaded").alias("loaded"))
        .where("ledgered")
    )
    files = text_files(silver).select("blob_path", "file_name")
    not_loaded = files.join(
        warehouse.select("blob_path").distinct(), "blob_path", "left_anti"
    )
    return skew_safe_join(not_loaded, processed, "file_name", "inner").select(
        "blob_path",
        F.when(F.col("loaded"), "namesake").otherwise("lost").alias("reason"),
    )


def edited_documents(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return `blob_path, updated_at` for text files updated since their name was last processed."""
    last_processed = ledger.groupBy("file_name").agg(
        F.max("processed_at").alias("processed_at")
    )
    files = text_files(silver).select("blob_path", "file_name", "updated_at")
    modified = skew_safe_join(files, last_processed, "file_name", "inner").where(
        "updated_at > processed_at"
    )
    return modified.select("blob_path", "updated_at")


def stale_texts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return `blob_path, source_path` for silver objects older than their source page."""
    candidates = extraction_candidates(bronze).drop("html")
    sources = first_per_key(candidates, ["blob_path"], ["source_path"])
    joined = sources.join(silver.select("blob_path", "updated_at"), "blob_path")
    return joined.where("source_updated_at > updated_at").select(
        "blob_path", "source_path"
    )


def orphan_documents(silver: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return `blob_path, n_rows` for warehouse documents missing from the silver layer."""
    warehouse_counts = warehouse.groupBy("blob_path").agg(F.count("*").alias("n_rows"))
    return warehouse_counts.join(silver, "blob_path", "left_anti")
