"""Queries against the same results stated in SQL and run by DuckDB."""

import duckdb
import pytest

from acervo.queries import (
    crawl,
    crawl_sql,
    documents,
    documents_sql,
    search,
    search_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    tickets,
    tickets_sql,
)
from acervo.schemas import INPUT_TABLES
from tests.support import assert_same_rows

SQL_BY_JOB = {
    crawl.derive_layer_keys: crawl_sql.LAYER_KEYS,
    crawl.fetch_pages: crawl_sql.DOWNLOADS,
    crawl.fetch_health_by_host: crawl_sql.HEALTH_BY_HOST,
    crawl.skip_existing_outputs: crawl_sql.EXTRACTION_BACKLOG,
    documents.pending_documents: documents_sql.PENDING_DOCUMENTS,
    documents.scan_file_manifest: documents_sql.FILE_MANIFEST,
    documents.export_and_scan_text_files: documents_sql.WHOLE_TEXTS,
    documents.ledger_csv_round_trip: documents_sql.LEDGER_ENTRIES,
    documents.compact_ledger: documents_sql.LATEST_LEDGER_ENTRIES,
    documents.reconcile_ledger_warehouse: documents_sql.RECONCILIATION,
    documents.enrich_resume: documents_sql.ROWS_AFTER_ONE_RUN,
    documents.parse_label_replies: documents_sql.LABEL_RESPONSES,
    documents.classify_documents: documents_sql.DOCUMENT_LABELS,
    documents.model_failure_rates: documents_sql.FAILURE_RATES,
    tickets.parse_ticket_fields: tickets_sql.TICKET_FIELDS,
    tickets.render_ticket_text: tickets_sql.PASSAGES,
    tickets.text_length_stats: tickets_sql.PASSAGE_LENGTHS,
    tickets.quarantine_bad_tickets: tickets_sql.REJECTED_TICKETS,
    tickets.status_summary: tickets_sql.WEEKLY_STATUSES,
    tickets.token_usage: tickets_sql.DAILY_TOKENS,
    snapshots.passage_length_stats: snapshots_sql.PASSAGE_LENGTHS,
    snapshots.preview_passages: snapshots_sql.PREVIEWS,
    snapshots.embedding_shape: snapshots_sql.VECTOR_SHAPES,
    snapshots.embedding_drift: snapshots_sql.DRIFT,
    snapshots.snapshot_diff: snapshots_sql.SNAPSHOT_DIFF,
    snapshots.union_snapshots: snapshots_sql.ALL_ROWS,
    snapshots.latest_ticket_versions: snapshots_sql.LATEST_VERSIONS,
    snapshots.prune_snapshots: snapshots_sql.SIZES_AFTER_PRUNING,
    search.cosine_top_k: search_sql.TOP_POINTS,
    search.search_distinct_tickets: search_sql.TOP_TICKETS,
    search.question_coverage: search_sql.CLOSE_MATCHES,
    streams.fetch_errors: streams_sql.HOURLY_RESPONSES,
    streams.question_search: streams_sql.TOP_CURRENT_TICKETS,
}


@pytest.mark.parametrize("dataset", ["sample"])
@pytest.mark.parametrize("query", SQL_BY_JOB)
def test_query_matches_sql(query, dataset, datasets, result):
    with duckdb.connect() as database:
        for name in INPUT_TABLES:
            database.read_parquet(f"{datasets[dataset]}/{name}.parquet").create_view(
                name
            )
        expected = database.sql(SQL_BY_JOB[query])
        assert list(result.records[0]) == expected.columns
        assert_same_rows(result.rows, expected.fetchall())
