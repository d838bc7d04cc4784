"""Tests for query plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from acervo.operators.incremental import anti_join_processed
from acervo.operators.numbering import number_rows, pair_with_previous, rank_rows
from acervo.queries import crawl, documents, search, snapshots, tickets
from tests.support import get_physical_plan, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skewed_join_key_is_split_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, "leia-me.txt").otherwise(
        F.col("id").cast("string")
    )
    files_df = spark.range(90_000).select(
        skewed_key.alias("file_name"), F.md5(F.col("id").cast("string"))
    )
    ledger_df = spark.range(1, 90_000, 3).select(
        F.col("id").cast("string").alias("file_name")
    )
    pending_df = anti_join_processed(files_df, ledger_df)
    assert len(pending_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(pending_df)


def test_row_numbering_and_pairing_span_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(3000).selectExpr(
        "least(id % 7, 4) AS hot", "md5(string(id)) AS name"
    )
    sorted_rows = collect_sorted_rows(df)
    assert collect_sorted_rows(number_rows(df, df.columns)) == [
        (n, *row) for n, row in enumerate(sorted_rows)
    ]
    pairs_df = pair_with_previous(df, ["hot"], ["name"]).selectExpr(
        "name", "previous.name AS before"
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (curr[1], prev[1])
        for prev, curr in zip(sorted_rows, sorted_rows[1:])
        if prev[0] == curr[0]
    )


@pytest.mark.parametrize(
    ("cap", "expected"), [(10, 10), (1500, 1500), (0, 2000), (-1, 2000)]
)
def test_rank_rows_applies_limit_only_when_positive(spark, cap, expected):
    ranked_df = rank_rows(spark.range(2000), ["id"], cap)
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (n, n + 1) for n in range(expected)
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (crawl.derive_layer_keys, "body"),
        (crawl.fetch_health_by_host, "body"),
        (crawl.skip_existing_outputs, "html"),
        (crawl.article_catalog, "embedding_json"),
        (documents.reconcile_ledger_warehouse, "embedding_json"),
        (snapshots.preview_passages, "embeddings"),
        (search.search_distinct_tickets, "texto"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, datasets, query, column):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_physical_plan(query(spark, datasets["sample"])),
    )
    assert scans and not any(f"{column}#" in columns for columns in scans)


@pytest.mark.parametrize(
    ("query", "step", "times"),
    [
        (crawl.index_link_changes, "ArrowEvalPython", 1),
        (crawl.orphan_bronze_pages, "ArrowEvalPython", 1),
        (tickets.token_usage, "parseJson", 2),
        (documents.parse_embedding_replies, "from_json", 1),
        (snapshots.latest_ticket_versions, "Window", 0),
        (search.cosine_top_k, "Exchange", 1),
        (search.cosine_top_k, "Partial", 1),
    ],
)
def test_expensive_operations_are_not_repeated_in_plan(
    spark, datasets, query, step, times
):
    assert get_physical_plan(query(spark, datasets["sample"])).count(step) == times
