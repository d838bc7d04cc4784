"""Diff, deduplicate and aggregate snapshots of embedded tickets."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.vectors import is_valid_nonzero_vector, is_valid_vector
from acervo.matrices import (
    SCORE_DECIMALS,
    to_normalized_matrix,
    sum_by_group,
    to_vectors,
)
from acervo.operators.numbering import pair_with_previous
from acervo.operators.relational import last_per_key, skew_safe_join
from acervo.operators.tickets import json_files
from acervo.schemas import TICKET_DIM
from acervo.storage.scratch import stage

ROW_ORDER = ["snapshot_ts", "source_file"]


def union_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Union the snapshots by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), snapshots)


def latest_ticket_versions(snapshots: DataFrame) -> DataFrame:
    """Return each ticket's latest row, with `first_snapshot_ts`, `n_rows` and `n_files`.

    A file without a `custom_id` counts as a separate ticket. The history is aggregated on the
    narrow columns, first per file, to avoid skew from tickets that are summarised many times.
    Passages and vectors are then fetched with a single join.
    """
    per_file = snapshots.groupBy("custom_id", "source_file").agg(
        F.min("snapshot_ts").alias("first"),
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.count("*").alias("rows"),
    )
    fallback_key = F.when(F.isnull("custom_id"), F.col("source_file"))
    history_aggs = dict(
        first_snapshot_ts=F.min("first"), n_rows=F.sum("rows"), n_files=F.count("*")
    )
    per_ticket = per_file.groupBy("custom_id", fallback_key).agg(
        F.max(F.struct(*ROW_ORDER)).alias("last"),
        *(expr.alias(name) for name, expr in history_aggs.items()),
    )
    latest = snapshots.join(per_ticket.select("last.*", *history_aggs), ROW_ORDER)
    return latest.select(*snapshots.columns, *history_aggs)


def current_ticket_vectors(
    snapshots: DataFrame, keep: Sequence[str] = (), dim: int = TICKET_DIM
) -> DataFrame:
    """Return `custom_id, vector` and the `keep` columns from each ticket's latest row.

    Tickets whose latest vector is invalid or all zeros are dropped.
    """
    tickets = snapshots.where(F.isnotnull("custom_id")).select(
        "custom_id", *ROW_ORDER, F.col("embeddings").alias("vector"), *keep
    )
    latest = last_per_key(tickets, ["custom_id"], ROW_ORDER)
    return latest.where(is_valid_nonzero_vector("vector", dim)).drop(*ROW_ORDER)


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the files added, removed, rewritten or reembedded between consecutive snapshots.

    A file has at most one row per snapshot, so its window partition is small, and passages and
    vectors are shuffled once. Only the comparison results are joined to the snapshot sequence.
    """
    file_window = Window.partitionBy("source_file").orderBy("snapshot_ts")
    edit_type = F.when(
        ~F.equal_null("texto", F.lag("texto").over(file_window)), "rewritten"
    ).when(
        ~F.equal_null("embeddings", F.lag("embeddings").over(file_window)), "reembedded"
    )
    file_versions = snapshots.select(
        *ROW_ORDER,
        F.lag("snapshot_ts").over(file_window).alias("seen_before"),
        F.lead("snapshot_ts").over(file_window).alias("seen_next"),
        edit_type.alias("edit"),
    )
    in_previous_snapshot = F.equal_null("seen_before", "previous_ts")
    upsert_event = F.struct(
        "snapshot_ts",
        "previous_ts",
        F.when(in_previous_snapshot, F.col("edit")).otherwise("added").alias("change"),
    )
    delete_event = F.struct(
        F.col("next_ts").alias("snapshot_ts"),
        F.col("snapshot_ts").alias("previous_ts"),
        F.when(~F.equal_null("seen_next", "next_ts"), "removed").alias("change"),
    )
    return (
        skew_safe_join(
            file_versions, _adjacent_snapshots(snapshots), "snapshot_ts", "inner"
        )
        .select("source_file", F.inline(F.array(upsert_event, delete_event)))
        .dropna(subset=["previous_ts", "change"])
        .select(*ROW_ORDER, "previous_ts", "change")
    )


def mark_superseded(snapshots: DataFrame, among: DataFrame) -> DataFrame:
    """Add `superseded`: whether a later snapshot in `among` contains the same file."""
    latest = among.groupBy("source_file").agg(F.max("snapshot_ts").alias("_latest"))
    is_superseded = F.col("snapshot_ts") < F.col("_latest")
    return snapshots.join(latest, "source_file").select(
        *snapshots.columns, is_superseded.alias("superseded")
    )


def plan_incremental_snapshot(
    files: DataFrame, snapshots: DataFrame, dim: int = TICKET_DIM
) -> DataFrame:
    """Add an `action` to each `.json` file, plus its `stored` passage and vector if reusable.

    A file is 'reused' if it is unmodified since its latest snapshot and has a passage and a valid
    vector there. It is 'new' if it is in no snapshot, and 'redone' otherwise.
    """
    files = json_files(files)
    stored = snapshots.select(
        *ROW_ORDER, F.struct("texto", "embeddings").alias("stored")
    )
    previous = snapshots.groupBy("source_file").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    is_reusable = (
        (
            F.unix_micros("modified_at")
            <= F.col("snapshot_ts").cast("decimal(20)") * 1_000_000
        )
        & F.isnotnull("stored.texto")
        & is_valid_vector("stored.embeddings", dim)
    )
    action = (
        F.when(F.isnull("snapshot_ts"), "new")
        .when(is_reusable, "reused")
        .otherwise("redone")
    )
    with_previous = files.join(previous, "source_file", "left").join(
        stored, ROW_ORDER, "left"
    )
    return with_previous.select(
        *files.columns,
        action.alias("action"),
        F.when(is_reusable, F.col("stored")).alias("stored"),
    )


def embedding_drift(snapshots: DataFrame, dim: int = TICKET_DIM) -> DataFrame:
    """Return the L2 norm of each snapshot's centroid and its distance from the previous centroid.

    A centroid is the mean of the snapshot's valid, nonzero embeddings scaled to unit length.
    """
    valid = snapshots.where(is_valid_nonzero_vector("embeddings", dim)).select(
        "snapshot_ts", "embeddings"
    )
    partial_sums = valid.mapInArrow(
        _sum_unit_vectors, "snapshot_ts bigint, n bigint, sums array<double>"
    )
    centroid_coords = (
        partial_sums.select(
            "snapshot_ts", "n", F.posexplode("sums").alias("axis", "total")
        )
        .groupBy("snapshot_ts", "axis")
        .agg(F.sum("n").alias("n_vectors"), (F.sum("total") / F.sum("n")).alias("mean"))
    )
    delta = F.col("mean") - F.lag("mean").over(
        Window.partitionBy("axis").orderBy("snapshot_ts")
    )

    def l2_norm(col_name: str) -> Column:
        return F.round(F.sqrt(F.sum(F.col(col_name) ** 2)), SCORE_DECIMALS)

    return (
        centroid_coords.withColumn("step", delta)
        .groupBy("snapshot_ts", "n_vectors")
        .agg(l2_norm("mean").alias("concentration"), l2_norm("step").alias("shift"))
    )


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timestamps = np.asarray(batch["snapshot_ts"])
        group_keys, counts, sums = sum_by_group(
            timestamps, to_normalized_matrix(batch, "embeddings")
        )
        yield pa.record_batch(
            {"snapshot_ts": group_keys, "n": counts, "sums": to_vectors(sums)}
        )


def _adjacent_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return `snapshot_ts, previous_ts, next_ts` for each snapshot that has an adjacent one."""
    pairs = pair_with_previous(
        snapshots.select("snapshot_ts").distinct(), [], ["snapshot_ts"]
    )
    previous_links = pairs.selectExpr(
        "snapshot_ts", "previous.snapshot_ts AS previous_ts"
    )
    next_links = pairs.selectExpr("previous.snapshot_ts", "snapshot_ts AS next_ts")
    links = previous_links.unionByName(next_links, allowMissingColumns=True)
    adjacent = links.groupBy("snapshot_ts").agg(
        F.max("previous_ts").alias("previous_ts"), F.max("next_ts").alias("next_ts")
    )
    return stage(adjacent, "snapshot-order").rows
