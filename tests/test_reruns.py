"""Idempotency and recovery tests: table state after reruns, interruptions and failures."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from acervo import schemas
from acervo.backends.encoders import HashingEncoder
from acervo.backends.http import HttpClient
from acervo.backends.models import DocumentModels
from acervo.backends.transports import RecordedTransport
from acervo.plans import collections, daily, ingest, requests, tickets, upkeep
from acervo.plans.enrichment import EnrichmentJob
from acervo.plans.migration import migrate_collection
from acervo.queries.workspace import Workspace
from acervo.storage import layers
from acervo.storage.collection import Collection
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import Table
from tests import awkward
from tests.by_hand import documents as hand_documents
from tests.by_hand import pages as hand_pages
from tests.by_hand import tickets as hand_tickets
from tests.by_hand.basics import InputTables
from tests.fakes import FakeHostedModels, SpyEncoder, recorded
from tests.support import assert_same_rows, collect_sorted_rows, stopping


@pytest.fixture
def work(spark, datasets):
    return Workspace(spark, datasets["awkward"])


@pytest.fixture
def data(datasets):
    return InputTables(datasets["awkward"])


def enrichment(workspace, **options):
    ledger = workspace.seed_ledger()
    warehouse = workspace.seed_warehouse()
    return EnrichmentJob(
        workspace.spark, ledger, warehouse, workspace.recorded_models(), **options
    )


def test_resuming_limited_crawl_matches_full_crawl(spark, work, data):
    bronze = work.seed_bronze()
    silver = work.seed_silver()
    visits_df = work["index_pages"]
    first_run = ingest.crawl_to_bronze(visits_df, bronze, work.web(), max_downloads=1)
    n_links = len(hand_pages.expected_article_links(data))
    n_deferred = collect_sorted_rows(first_run.rows, "outcome").count(("deferred",))
    counts = {"stored": 1, "failed": 0, "deferred": n_deferred}
    assert (
        n_deferred
        and first_run.report == {"bad_index_pages": 2, "links": n_links} | counts
    )
    resumed_run = ingest.ingest_to_silver(visits_df, bronze, silver, work.web())
    rerun = ingest.ingest_to_silver(visits_df, bronze, silver, work.web())
    expected = [
        (path, text) for path, _, _, text in hand_pages.expected_ingested_pages(data)
    ]
    assert_same_rows(
        collect_sorted_rows(resumed_run.rows, "blob_path", "text"), expected
    )
    assert (
        resumed_run.report["stored"],
        rerun.report["stored"],
        rerun.report["extracted"],
    ) == (1, 0, 0)
    failed = [
        (path,)
        for path, _, outcome, *_ in hand_pages.crawl(data)
        if outcome == "failed"
    ]
    assert_same_rows(
        collect_sorted_rows(layers.failed_downloads(spark, bronze).read(), "blob_path"),
        failed,
    )
    content_type_counts = Counter(
        collect_sorted_rows(layers.bronze_layer(spark, bronze).read(), "content_type")
    )
    assert content_type_counts == {(None,): len(data.bronze_blobs), ("text/html",): 2}


def test_dead_links_do_not_stall_limited_crawl(spark, work):
    dead_urls = [f"http://h/dead{n}" for n in range(10)]
    live_urls = [f"http://h/{n}" for n in range(12)]
    visit = (
        1,
        "portal",
        awkward.at(0),
        200,
        awkward.build_menu_html(*map(awkward.item, dead_urls + live_urls)),
    )
    responses = [(url, 1, awkward.at(0), 200, "page") for url in live_urls]
    visits_df = spark.createDataFrame([visit], schemas.INDEX_PAGES).coalesce(1)
    transport = RecordedTransport(
        spark.createDataFrame(responses, schemas.FETCH_REPLIES).coalesce(1)
    )
    reports = [
        ingest.crawl_to_bronze(visits_df, work.location("bronze"), transport, 10).report
        for _ in "abc"
    ]
    assert [(report["stored"], report["deferred"]) for report in reports] == [
        (0, 12),
        (10, 12),
        (2, 2),
    ]


def test_record_visits_appends_to_existing_table(spark, work, data):
    visits_path = work.seed_visits()
    transport = RecordedTransport(work["portal_replies"])
    report = ingest.record_visits(
        work["index_pages"], visits_path, work.seed_bronze(), transport
    ).report
    assert report == {"portals": 4, "failed": 3}
    stored = collect_sorted_rows(layers.index_pages(spark, visits_path).read())
    assert stored[:-4] == collect_sorted_rows(work["index_pages"])
    assert [row[:2] for row in stored[-4:]] == [
        (8, "P1"),
        (9, "p1"),
        (10, "p2"),
        (11, "p3"),
    ]


@pytest.mark.parametrize("table", ["bronze", "silver", "warehouse", "ledger"])
def test_interrupted_update_recovers_without_data_loss_or_duplicates(
    spark, datasets, table
):
    work = Workspace(spark, datasets["sample"])
    data = InputTables(datasets["sample"])
    models = DocumentModels.stand_ins()
    job = EnrichmentJob(spark, work.seed_ledger(), work.seed_warehouse(), models)
    args = (
        work["fetch_replies"],
        work.seed_bronze(),
        work.seed_silver(),
        work.web(),
        job,
    )
    with stopping(before_commit_to=table):
        daily.update_changed_articles(*args)
    daily.update_changed_articles(*args)
    changed = {
        row[1]: row[4] for row in hand_documents.expected_updated_documents(data)
    }
    existing = [(row.blob_path, row.text_preview) for row in data.warehouse_rows]
    unchanged = [row for row in existing if row[0] not in changed]
    stored = collect_sorted_rows(job.warehouse.read(), "blob_path", "text_preview")
    assert_same_rows(stored, [*unchanged, *changed.items()])
    assert job.ledger.read().count() == len(data.control_ledger) + len(changed)
    if table == "ledger":
        assert set(daily.update_changed_articles(*args).report.values()) == {0}


def test_refresh_changed_pages_is_idempotent(spark, work, data):
    bronze = work.seed_bronze()
    runs = [
        ingest.refresh_changed_pages(work["fetch_replies"], bronze, work.web())
        for _ in "ab"
    ]
    assert [run.report["replaced"] for run in runs] == [1, 0]
    expected = {blob.blob_path: blob.html for blob in data.bronze_blobs}
    expected["bronze/httphold/httphold.html"] = hand_pages.simulate_fetch(
        data, "http://h/old"
    ).html
    stored = collect_sorted_rows(
        layers.bronze_layer(spark, bronze).read(), "blob_path", "html"
    )
    assert_same_rows(stored, expected.items())


@pytest.mark.parametrize("table", ["warehouse", "ledger"])
def test_enrichment_recovers_from_failed_write(spark, work, data, tmp_path, table):
    client = HttpClient(open_session=partial(FakeHostedModels, tmp_path / "calls"))
    models = DocumentModels.hosted("label", "embed", client)
    args = spark, work.location("ledger"), work.location("warehouse"), models
    with stopping(before_commit_to=table):
        EnrichmentJob(*args).run(work["silver_blobs"])
    job = EnrichmentJob(*args)
    assert collect_sorted_rows(job.ledger.read()) == []
    job.run(work["silver_blobs"])
    versions = (job.ledger.version(), job.warehouse.version())
    n_files = len(hand_documents.get_text_blobs(data))
    report = job.run(work["silver_blobs"]).report
    assert report == {
        "ledgered": n_files,
        "listed": n_files,
        "pending": 0,
        "written": 0,
    }
    assert (job.ledger.version(), job.warehouse.version()) == versions
    ledger_rows, warehouse_rows = (
        collect_sorted_rows(t.read(), "file_name", "classification")
        for t in (job.ledger, job.warehouse)
    )
    assert ledger_rows == warehouse_rows
    n_inference_passes = 2 if table == "warehouse" else 1
    assert len(recorded(tmp_path / "calls")) == n_inference_passes * 2 * len(
        hand_documents.get_nonblank_texts(data)
    )


def test_load_is_published_to_external_warehouse_before_ledger_commit(
    spark, work, data
):
    def publish(df, load_id):
        layers.sink_warehouse_append(
            df, load_id, work.location("outside"), connectors.pop()
        )

    connectors = ["json", "no-such-connector"]
    job = enrichment(work, publish=publish)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        job.run(work["silver_blobs"])
    assert job.ledger.read().count() == len(data.control_ledger)
    job.run(work["silver_blobs"])
    assert spark.read.json(work.location("outside")).count() == len(
        hand_documents.pending(data)
    )


@pytest.mark.parametrize(
    ("step", "by_hand"),
    [
        (EnrichmentJob.run, hand_documents.loaded),
        (EnrichmentJob.backfill, hand_documents.backfilled),
        (EnrichmentJob.refresh_edited, hand_documents.edited),
    ],
)
def test_load_is_published_once_despite_failure_before_ledger_commit(
    spark, work, data, step, by_hand
):
    external_path = work.location("outside")
    job = enrichment(
        work, publish=partial(layers.sink_warehouse_append, path=external_path)
    )
    with stopping(before_commit_to="ledger"):
        step(job, work["silver_blobs"])
    step(job, work["silver_blobs"])
    published = collect_sorted_rows(
        spark.read.parquet(external_path), "file_name", "blob_path"
    )
    assert_same_rows(published, [row[:2] for row in by_hand(data)])


def test_retry_failures_leaves_failed_documents_pending(work, data):
    loaded_df = enrichment(work, retry_failures=True).run(work["silver_blobs"]).rows
    pending_paths = {path for path, *_ in hand_documents.pending(data)}
    blank_document_paths = (
        pending_paths - hand_documents.get_nonblank_texts(data).keys()
    )
    assert {
        path for (path,) in collect_sorted_rows(loaded_df, "blob_path")
    } == blank_document_paths


def test_backfill_and_refresh_are_idempotent(work, data):
    job = enrichment(work)
    silver_df = work["silver_blobs"]
    backfilled = list(hand_documents.backfilled(data))
    edited = list(hand_documents.edited(data))
    assert [job.backfill(silver_df).report["written"] for _ in "ab"] == [
        len(backfilled),
        0,
    ]
    assert [job.refresh_edited(silver_df).report["written"] for _ in "ab"] == [
        len(edited),
        0,
    ]
    initial_counts = Counter(row.blob_path for row in data.warehouse_rows)
    stored_counts = Counter(
        path for (path,) in collect_sorted_rows(job.warehouse.read(), "blob_path")
    )
    assert stored_counts == dict(initial_counts) | {
        row[1]: 1 for row in backfilled + edited
    }


def test_repair_changes_only_repaired_vectors(spark, work, data):
    path = work.seed_warehouse()
    action_counts = Counter(
        row[2] for row in hand_documents.expected_embedding_repairs(data)
    )
    reports = [
        upkeep.repair_fallback_vectors(work["model_replies"], path).report for _ in "ab"
    ]
    assert reports[1] == {"rewritten": 0, "still_broken": action_counts["broken"]}
    before = collect_sorted_rows(work["warehouse_rows"])
    after = collect_sorted_rows(layers.warehouse(spark, path).read())
    assert_same_rows(*([row[:3] + row[4:] for row in rows] for rows in (before, after)))
    assert (Counter(after) - Counter(before)).total() == action_counts["repaired"] > 0


def test_compaction_is_atomic(spark, work, data):
    path = work.seed_ledger()
    with stopping(before_commit_to="ledger"):
        upkeep.compact_ledger(spark, path)
    assert layers.scan_control_ledger(spark, path).count() == len(data.control_ledger)
    for _ in "ab":
        upkeep.compact_ledger(spark, path)
        expected = [entry[:3] for entry in hand_pages.get_latest_ledger_entries(data)]
        assert_same_rows(
            collect_sorted_rows(layers.scan_control_ledger(spark, path)), expected
        )


def test_daily_refresh_aborts_on_stage_failure_and_completes_on_retry(
    spark, work, data
):
    job = EnrichmentJob(
        spark, work.seed_ledger(), work.location("new"), DocumentModels.stand_ins()
    )
    args = (
        work["index_pages"],
        work.seed_bronze(),
        work.seed_silver(),
        work.web(),
        job,
        0,
    )
    with stopping(before_commit_to="silver"):
        daily.daily_refresh(*args)
    assert collect_sorted_rows(job.warehouse.read()) == []
    assert daily.daily_refresh(*args).report["stored"] == 0
    stored = collect_sorted_rows(
        job.warehouse.read(), "file_name", "blob_path", "classification"
    )
    assert_same_rows(
        stored, [row[:3] for row in hand_documents.expected_daily_enrichment(data)]
    )


def test_restarted_refresh_does_not_duplicate_snapshot(spark, work, data, tmp_path):
    encoder = SpyEncoder(tmp_path / "calls")
    gold = work.location("gold")
    args = work["ticket_files"], gold, work.location("collections"), encoder
    with stopping(before_commit_to="tickets"):
        tickets.refresh_ticket_index(*args)
    n_passages = len(hand_tickets.get_files_with_passage(data))
    assert tickets.refresh_ticket_index(*args).report["points"] == n_passages
    assert sum(map(len, recorded(encoder.log))) == n_passages
    assert (
        tickets.refresh_ticket_index(*args, snapshot_ts=5).report["points"]
        == 2 * n_passages
    )


def test_snapshot_preserves_top_level_keys_and_reports_metrics(spark, work, data):
    gold = work.location("gold")
    for _ in "ab":
        result = tickets.gold_snapshot(
            work["ticket_files"], gold, HashingEncoder(8), snapshot_ts=7
        )
    [(n_valid, n_invalid, mean_chars)] = hand_tickets.expected_current_length_stats(
        data
    )
    assert result.report == {
        "passages": n_valid,
        "mean_chars": mean_chars,
        "width": 8,
        "quarantined": n_invalid,
    }
    stored_df = (
        SnapshotStore(spark, gold).scan().select("source_file", F.map_keys("top_level"))
    )
    expected = [
        (file.source_file, sorted(file.envelope))
        for file in hand_tickets.get_files_with_passage(data)
    ]
    assert_same_rows(collect_sorted_rows(stored_df), expected)
    quarantined = collect_sorted_rows(
        tickets.ticket_quarantine(spark, gold).read(), "raw_json"
    )
    assert_same_rows(
        quarantined,
        [(file.raw_json,) for file in hand_tickets.files(data) if file.faults],
    )


def test_incremental_snapshot_does_not_reencode_reused_files(work, data, tmp_path):
    encoder = SpyEncoder(tmp_path / "calls")
    gold = work.seed_snapshots()
    for snapshot_ts in (1_750_000_000, 1_750_000_001):
        result = tickets.incremental_snapshot(
            work["ticket_files"], gold, encoder, snapshot_ts
        )
    n_encoded = sum(
        row[1] != "reused" for row in hand_tickets.expected_incremental_snapshot(data)
    )
    assert sum(map(len, recorded(encoder.log))) == n_encoded
    assert set(collect_sorted_rows(result.rows, "action")) == {("reused",)}


def test_pruning_modifies_only_snapshots_with_removed_rows(spark, work, data):
    gold = work.seed_snapshots()
    store = SnapshotStore(spark, gold)
    row_counts = hand_tickets.pruned(data)
    original_locations = {name: store.location(name) for name in store.names()}
    with stopping(before_commit_to="gold"):
        upkeep.prune_snapshots(spark, gold)
    assert store.scan().count() == len(data.ticket_snapshots)
    retired_paths = upkeep.prune_snapshots(spark, gold).report["retired"]
    assert store.names() == [name for name, _, n_after in row_counts if n_after]
    for name, n_before, n_after in row_counts:
        assert (store.location(name) == original_locations[name]) == (
            n_before == n_after
        )
        assert (f"{gold}/{original_locations[name]}" in retired_paths) == (
            n_before != n_after
        )
    assert upkeep.prune_snapshots(spark, gold).report["pruned"] == 0


def test_snapshot_expiration_frees_storage_only_after_commit(spark, datasets):
    work = Workspace(spark, datasets["sample"])
    gold = work.seed_snapshots()
    input_path = Path(work.path("ticket_snapshots"))

    def get_storage_size():
        files = Path(gold.removeprefix("file:")).rglob("*.parquet")
        return sum(file.stat().st_size for file in files)

    initial_size = get_storage_size()
    input_bytes = input_path.read_bytes()
    with stopping(before_commit_to="gold"):
        upkeep.prune_snapshots(spark, gold, expire=True)
    assert SnapshotStore(spark, gold).scan().count() == work["ticket_snapshots"].count()
    orphaned_size = get_storage_size() - initial_size
    assert upkeep.prune_snapshots(spark, gold, expire=True).report["expired"]
    assert (
        get_storage_size() - orphaned_size < 0.8 * initial_size
        and input_path.read_bytes() == input_bytes
    )
    actual_latest, expected_latest = (
        collect_sorted_rows(df.groupBy("source_file").agg(F.max("snapshot_ts")))
        for df in (SnapshotStore(spark, gold).scan(), work["ticket_snapshots"])
    )
    assert actual_latest == expected_latest


def test_migration_is_atomic_and_includes_concurrent_writes(
    spark, work, data, monkeypatch
):
    root = work.location("collections")
    upserts_df = work["point_upserts"]
    live_collection = Collection(spark, root, "live").create_if_missing(64)
    collections.upsert_points(
        upserts_df.where("batch_no = 2"), live_collection, "first"
    )
    initial_points = collect_sorted_rows(live_collection.points())
    with stopping(before_commit_to="collections/live"):
        migrate_collection(spark, root, "live", HashingEncoder(8))
    assert (
        live_collection.dimension(),
        collect_sorted_rows(live_collection.points()),
    ) == (64, initial_points)

    def create_successor_with_concurrent_writes(
        collection, original_successor=Collection.successor
    ):
        collections.upsert_points(
            upserts_df.where("batch_no > 2"), collection, "meanwhile"
        )
        return original_successor(collection)

    monkeypatch.setattr(
        Collection, "successor", create_successor_with_concurrent_writes
    )
    migrate_collection(spark, root, "live", HashingEncoder(1024))
    assert live_collection.info() == ("live", 1024, "cosine")
    expected = [point[:3] for point in hand_tickets.expected_migrated_points(data)]
    assert_same_rows(
        collect_sorted_rows(live_collection.points(), "id", "upsert_id", "vector"),
        expected,
    )


def test_upsert_points_is_idempotent(spark, work, data):
    collection = Collection(
        spark, work.location("collections"), "live"
    ).create_if_missing(64)
    with stopping(before_commit_to="live"):
        collections.upsert_points(work["point_upserts"], collection, "monday")
    n_rejected = collection.quarantine.read().count()
    for _ in "ab":
        collections.upsert_points(work["point_upserts"], collection, "monday")
    assert collection.quarantine.read().count() == n_rejected > 0
    expected = [point[:2] for point in hand_tickets.expected_upserted_points(data)]
    assert_same_rows(
        collect_sorted_rows(collection.points(), "id", "upsert_id"), expected
    )


def test_rejected_requests_are_stored_with_reason(spark, work, data):
    for _ in "ab":
        requests.answer_requests(
            work["embed_requests"], work.location("replies"), HashingEncoder(8)
        )
    reason_counts = Counter(
        collect_sorted_rows(Table(spark, work.location("replies")).read(), "reason")
    )
    assert reason_counts == {
        (None,): 5,
        ("bad_item",): 3,
        ("no_list",): 5,
        ("bad_body",): 5,
    }
