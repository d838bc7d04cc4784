"""Deduplication and reconciliation of the append-only ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import nulls_last_key
from acervo.operators.relational import first_per_key, skew_safe_join


def latest_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entry and the entry count (`n_lines`) for each file name.

    Ties are broken by label in ascending order.
    """
    newest_first = [
        nulls_last_key(-F.unix_micros("processed_at")),
        nulls_last_key("classification"),
    ]
    valid_entries = ledger.where(F.isnotnull("file_name"))
    return first_per_key(
        valid_entries, ["file_name"], newest_first, n_lines=F.count("*")
    )


def rows_per_document(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count each loaded document's warehouse rows and the ledger entries with its file name."""
    warehouse_counts = warehouse.groupBy("file_name", "blob_path").agg(
        F.count("*").alias("n_warehouse")
    )
    ledger_counts = ledger.groupBy("file_name").agg(F.count("*").alias("n_ledger"))
    return skew_safe_join(warehouse_counts, ledger_counts, "file_name").fillna(
        {"n_ledger": 0}
    )


def reconcile(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return row counts and a reconciliation `verdict` for each file name in either table."""
    ledger_rows = ledger.select(
        "file_name", "classification", F.lit(True).alias("in_ledger")
    )
    warehouse_rows = warehouse.select("file_name", "classification", "blob_path")
    file_stats = (
        ledger_rows.unionByName(warehouse_rows, allowMissingColumns=True)
        .where(F.isnotnull("file_name"))
        .groupBy("file_name")
        .agg(
            F.count("in_ledger").alias("n_ledger"),
            F.count_if(F.isnull("in_ledger")).alias("n_warehouse"),
            F.count_distinct("blob_path").alias("n_paths"),
            (F.min("classification") != F.max("classification")).alias("labels_differ"),
        )
    )
    verdict = (
        F.when(F.col("n_warehouse") == 0, "not_loaded")
        .when(F.col("n_ledger") == 0, "not_ledgered")
        .when(F.col("labels_differ"), "label_conflict")
        .when(F.greatest("n_ledger", "n_warehouse") > F.col("n_paths"), "repeated")
        .otherwise("ok")
    )
    return file_stats.withColumn("verdict", verdict).drop("labels_differ")
