"""Command-line interface: `python -m acervo JOB ...` runs one job and prints its report as JSON."""

import argparse
import json
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from acervo import schemas
from acervo.backends.encoders import Encoder, HashingEncoder
from acervo.backends.http import MAX_IN_FLIGHT, HttpClient
from acervo.backends.models import DocumentModels
from acervo.backends.onnx_encoder import OnnxEncoder
from acervo.backends.transports import HttpTransport, RecordedTransport, Transport
from acervo.learning.corpus_encoder import CorpusEncoder
from acervo.operators import crawl as crawling
from acervo.operators.points import most_common_dim
from acervo.plans import (
    collections,
    daily,
    folders,
    ingest,
    migration,
    requests,
    tickets,
    upkeep,
)
from acervo.plans.enrichment import EnrichmentJob
from acervo.plans.outcome import Outcome
from acervo.search.ranking import Ranking
from acervo.search.retrieval import search_collection, searchable_points
from acervo.session import get_session
from acervo.sources.files import scan_json_documents
from acervo.storage import layers
from acervo.storage.collection import Collection
from acervo.storage.snapshots import SnapshotStore
from acervo.storage.table import Table
from acervo.streaming import help_centre, vectors
from acervo.streaming.feeds import read_feed

Job = Callable[[SparkSession, Namespace], Outcome | DataFrame | None]


def _path(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


OPTIONS = {
    "bronze": _path("the layer of stored pages"),
    "silver": _path("the layer of article texts"),
    "ledger": _path("the CSV ledger of enriched files"),
    "warehouse": _path("the table of labels, vectors and previews"),
    "snapshots": _path("the store of ticket snapshots"),
    "collections": _path("the folder of vector collections"),
    "table": _path("a layer, the warehouse or one collection"),
    "index-pages": _path("Parquet table of visits to the portals"),
    "visits": _path("the stored visits to the portals, which visit-portals adds to"),
    "recorded-web": _path("Parquet table of replies to use instead of the live web"),
    "recorded-models": _path(
        "Parquet table of replies to use instead of the hosted models"
    ),
    "ticket-folder": _path("folder with one JSON file per ticket summary"),
    "ticket-table": _path("Parquet table of ticket summary files"),
    "input": _path("Parquet table of the rows to process"),
    "feed": _path("folder in which Parquet files arrive"),
    "checkpoint": _path("where the stream keeps its progress"),
    "folder": _path("folder with one file per document"),
    "data": _path("folder of input tables"),
    "output": _path("where to store the result"),
    "name": {"help": "the collection's name"},
    "delivery": {"help": "a name for this set of writes, so that it can be sent again"},
    "query": {"metavar": "MODULE.FUNCTION", "help": "a function of acervo.queries"},
    "question": {
        "action": "append",
        "help": "a question to search for; may be repeated",
    },
    "top": {"type": int, "default": 5, "help": "results per question"},
    "portal": {
        "action": "append",
        "metavar": "URL",
        "help": "a portal to visit; may be repeated",
    },
    "max-downloads": {
        "type": int,
        "default": crawling.NO_CAP,
        "help": "by default no cap",
    },
    "max-in-flight": {
        "type": int,
        "default": MAX_IN_FLIGHT,
        "help": "downloads at a time",
    },
    "max-per-host": {"type": int, "help": "downloads at a time from one host"},
    "max-model-calls": {
        "type": int,
        "help": f"calls at a time; {MAX_IN_FLIGHT} if hosted",
    },
    "width": {
        "type": int,
        "help": "of a new collection; by default that of most of its vectors",
    },
    "at": {
        "type": int,
        "metavar": "SECOND",
        "help": "the snapshot's name; by default now",
    },
    "encoder": {
        "help": "onnx:WIDTH:FOLDER, learnt:PATH, hashing:WIDTH or your own MODULE:OBJECT"
    },
    "hosted-models": {
        "nargs": 2,
        "metavar": ("LABEL_URL", "EMBED_URL"),
        "help": "two endpoints",
    },
    "stand-in-models": {
        "action": "store_true",
        "help": "use a keyword rule and feature hashing",
    },
    "retry-failures": {
        "action": "store_true",
        "help": "leave documents pending if a model fails",
    },
    "publish": {
        "metavar": "CONNECTOR",
        "help": "also append each load through this Spark format",
    },
    "publish-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for the connector",
    },
    "secret-header": {
        "action": "append",
        "metavar": "HEADER=VARIABLE",
        "help": "send the models this header with the value of that environment variable",
    },
}

INDEX_OPTIONS = "visits|index-pages|portal"
WEB_OPTIONS = "recorded-web max-in-flight max-per-host"
CRAWL_OPTIONS = f"{WEB_OPTIONS} max-downloads"
MODEL_OPTIONS = "hosted-models|recorded-models|stand-in-models"
ENRICHMENT_OPTIONS = (
    "secret-header max-model-calls retry-failures publish publish-option"
)
TICKET_OPTIONS = "ticket-folder|ticket-table"
SNAPSHOT_TYPES = {"snapshot_ts": "bigint", "embeddings": "array<float>"}

_jobs: list[tuple[Job, str, str]] = []


def register_job(required_args: str, optional_args: str = "") -> Callable[[Job], Job]:
    """Register a subcommand and its options. `a|b` requires exactly one of `a` and `b`."""

    def register(job: Job) -> Job:
        _jobs.append((job, required_args, optional_args))
        return job

    return register


@register_job("input|portal visits bronze", WEB_OPTIONS)
def visit_portals(spark: SparkSession, args: Namespace) -> Outcome:
    """Download the index page of each portal in --portal or --input and record the visits."""
    portals = (
        spark.read.parquet(args.input) if args.input else _build_portals_df(spark, args)
    )
    return ingest.record_visits(
        portals, args.visits, args.bronze, _build_transport(spark, args)
    )


@register_job(f"{INDEX_OPTIONS} bronze", CRAWL_OPTIONS)
def crawl(spark: SparkSession, args: Namespace) -> Outcome:
    """Download the listed pages that are not yet in the bronze layer."""
    transport = _build_transport(spark, args)
    return ingest.crawl_to_bronze(
        _load_visits(spark, args, transport), args.bronze, transport, args.max_downloads
    )


@register_job("bronze silver")
def extract(spark: SparkSession, args: Namespace) -> Outcome:
    """Extract article text from bronze pages that are not yet in the silver layer."""
    return ingest.bronze_to_silver(spark, args.bronze, args.silver)


@register_job(f"{INDEX_OPTIONS} bronze silver", CRAWL_OPTIONS)
def crawl_and_extract(spark: SparkSession, args: Namespace) -> Outcome:
    """Crawl from the index pages and extract article text in one run."""
    transport = _build_transport(spark, args)
    visits = _load_visits(spark, args, transport)
    return ingest.ingest_to_silver(
        visits, args.bronze, args.silver, transport, args.max_downloads
    )


@register_job(f"silver ledger warehouse {MODEL_OPTIONS}", ENRICHMENT_OPTIONS)
def enrich(spark: SparkSession, args: Namespace) -> Outcome:
    """Label and embed documents that are not yet in the ledger."""
    return _build_enrichment_job(spark, args).run(
        layers.silver_layer(spark, args.silver).read()
    )


@register_job(
    f"{INDEX_OPTIONS} bronze silver ledger warehouse {MODEL_OPTIONS}",
    f"{CRAWL_OPTIONS} {ENRICHMENT_OPTIONS}",
)
def daily_refresh(spark: SparkSession, args: Namespace) -> Outcome:
    """Crawl, extract, label and embed all new pages."""
    transport = _build_transport(spark, args)
    enrichment = _build_enrichment_job(spark, args)
    visits = _load_visits(spark, args, transport)
    return daily.daily_refresh(
        visits, args.bronze, args.silver, transport, enrichment, args.max_downloads
    )


@register_job("input bronze", WEB_OPTIONS)
def refresh_pages(spark: SparkSession, args: Namespace) -> Outcome:
    """Re-download the stored pages listed in a table of URLs and replace those that changed."""
    urls = spark.read.parquet(args.input).select("url")
    return ingest.refresh_changed_pages(
        urls, args.bronze, _build_transport(spark, args)
    )


@register_job("bronze silver")
def refresh_texts(spark: SparkSession, args: Namespace) -> Outcome:
    """Re-extract bronze pages that are newer than their silver text."""
    return ingest.refresh_stale_texts(spark, args.bronze, args.silver)


@register_job(f"silver ledger warehouse {MODEL_OPTIONS}", ENRICHMENT_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> Outcome:
    """Backfill documents that are marked as processed but missing from the warehouse."""
    return _build_enrichment_job(spark, args).backfill(
        layers.silver_layer(spark, args.silver).read()
    )


@register_job(f"silver ledger warehouse {MODEL_OPTIONS}", ENRICHMENT_OPTIONS)
def refresh_edited(spark: SparkSession, args: Namespace) -> Outcome:
    """Re-enrich files modified since they were processed."""
    return _build_enrichment_job(spark, args).refresh_edited(
        layers.silver_layer(spark, args.silver).read()
    )


@register_job(
    f"input bronze silver ledger warehouse {MODEL_OPTIONS}",
    f"{WEB_OPTIONS} {ENRICHMENT_OPTIONS}",
)
def update_changed(spark: SparkSession, args: Namespace) -> Outcome:
    """Re-download the articles in a table of URLs and propagate changes to the warehouse."""
    urls = spark.read.parquet(args.input).select("url")
    transport = _build_transport(spark, args)
    enrichment = _build_enrichment_job(spark, args)
    return daily.update_changed_articles(
        urls, args.bronze, args.silver, transport, enrichment
    )


@register_job("warehouse recorded-models")
def repair_vectors(spark: SparkSession, args: Namespace) -> Outcome:
    """Replace zero and corrupt vectors with the results of newer successful calls."""
    responses = spark.read.schema(schemas.MODEL_REPLIES).parquet(args.recorded_models)
    return upkeep.repair_fallback_vectors(responses, args.warehouse)


@register_job("ledger")
def compact_ledger(spark: SparkSession, args: Namespace) -> Outcome:
    """Compact the ledger to one current entry per name."""
    return upkeep.compact_ledger(spark, args.ledger)


@register_job("table")
def compact_table(spark: SparkSession, args: Namespace) -> Outcome:
    """Compact a layer, warehouse or collection into a single part."""
    return upkeep.compact_table(spark, args.table)


@register_job("folder bronze|silver")
def import_folder(spark: SparkSession, args: Namespace) -> Outcome:
    """Import the files under a folder's bronze/ or silver/ prefix into the matching layer."""
    prefix = "bronze" if args.bronze else "silver"
    return folders.import_folder(args.folder, prefix, _get_layer_table(spark, args))


@register_job("bronze|silver folder")
def export_layer(spark: SparkSession, args: Namespace) -> Outcome:
    """Export a layer as one file per document."""
    return folders.export_layer(_get_layer_table(spark, args), args.folder)


@register_job(f"{TICKET_OPTIONS} snapshots encoder", "at")
def snapshot(spark: SparkSession, args: Namespace) -> Outcome:
    """Render and embed every ticket file, and save a new snapshot."""
    files = _read_ticket_files(spark, args)
    encoder = _load_encoder(spark, args)
    return tickets.gold_snapshot(files, args.snapshots, encoder, args.at)


@register_job(f"{TICKET_OPTIONS} snapshots encoder", "at")
def snapshot_changes(spark: SparkSession, args: Namespace) -> Outcome:
    """Save a new snapshot, encoding only the files that are new or changed."""
    files = _read_ticket_files(spark, args)
    encoder = _load_encoder(spark, args)
    return tickets.incremental_snapshot(files, args.snapshots, encoder, args.at)


@register_job("input snapshots")
def import_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Import snapshots from a Parquet table with a snapshot_ts column."""
    df = spark.read.option("mergeSchema", "true").parquet(args.input)
    typed_df = df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in SNAPSHOT_TYPES.items()}
    )
    SnapshotStore(spark, args.snapshots).save_all(typed_df)


@register_job("snapshots collections name")
def rebuild_collection(spark: SparkSession, args: Namespace) -> Outcome:
    """Rebuild a collection from all snapshots."""
    return collections.rebuild_ticket_collection(
        spark, args.snapshots, args.collections, args.name
    )


@register_job(f"{TICKET_OPTIONS} snapshots collections name encoder", "at")
def refresh_index(spark: SparkSession, args: Namespace) -> Outcome:
    """Save a new snapshot, then rebuild the collection."""
    files = _read_ticket_files(spark, args)
    encoder = _load_encoder(spark, args)
    return tickets.refresh_ticket_index(
        files, args.snapshots, args.collections, encoder, args.at, args.name
    )


@register_job("snapshots")
def prune_snapshots(spark: SparkSession, args: Namespace) -> Outcome:
    """Drop superseded rows from old snapshots."""
    return upkeep.prune_snapshots(spark, args.snapshots)


@register_job("warehouse collections name")
def publish_documents(spark: SparkSession, args: Namespace) -> Outcome:
    """Publish the warehouse's vectors as a collection."""
    warehouse_df = layers.warehouse(spark, args.warehouse).read()
    return collections.build_document_collection(
        warehouse_df, args.collections, args.name
    )


@register_job("input collections name delivery", "width")
def upsert_points(spark: SparkSession, args: Namespace) -> Outcome:
    """Upsert a table of points into a collection."""
    upserts = spark.read.schema(schemas.POINT_UPSERTS).parquet(args.input)
    return collections.upsert_points(
        upserts, _open_live_collection(args, upserts), args.delivery
    )


@register_job("collections name encoder", "input")
def migrate_collection(spark: SparkSession, args: Namespace) -> Outcome:
    """Migrate a collection and any pending upserts to a different encoder."""
    pending_df = args.input and spark.read.schema(schemas.POINT_UPSERTS).parquet(
        args.input
    )
    encoder = _load_encoder(spark, args)
    return migration.migrate_collection(
        spark, args.collections, args.name, encoder, pending_df
    )


@register_job("input output encoder")
def answer_requests(spark: SparkSession, args: Namespace) -> Outcome:
    """Process a table of embedding requests."""
    requests_df = spark.read.schema(schemas.EMBED_REQUESTS).parquet(args.input)
    return requests.answer_requests(
        requests_df, args.output, _load_encoder(spark, args)
    )


@register_job("collections name encoder question", "top output")
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search a collection for the top-k points for each question."""
    questions = spark.createDataFrame(
        enumerate(args.question), "question_id bigint, question string"
    )
    collection = Collection(spark, args.collections, args.name)
    return search_collection(
        questions, collection, _load_encoder(spark, args), args.top
    )


@register_job(f"feed ledger warehouse checkpoint {MODEL_OPTIONS}", ENRICHMENT_OPTIONS)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Label and embed new text files from the feed."""
    feed = read_feed(spark, args.feed, schemas.SILVER_BLOBS)
    help_centre.incremental_enrich(
        feed, _build_enrichment_job(spark, args), args.checkpoint
    )


@register_job("feed silver checkpoint")
def stream_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract article text from new pages in the feed."""
    feed = read_feed(spark, args.feed, schemas.BRONZE_BLOBS)
    help_centre.extract_arriving_pages(feed, args.silver, args.checkpoint)


@register_job("feed output checkpoint")
def stream_links(spark: SparkSession, args: Namespace) -> None:
    """Update the discovered links from new index pages in the feed."""
    feed = read_feed(spark, args.feed, schemas.INDEX_PAGES)
    help_centre.discover_links(feed, args.output, args.checkpoint)


@register_job("feed output checkpoint")
def stream_fetch_errors(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly counts from new fetch responses in the feed."""
    feed = read_feed(spark, args.feed, schemas.FETCH_REPLIES)
    help_centre.monitor_fetches(feed, args.output, args.checkpoint)


@register_job("feed collections name encoder checkpoint")
def stream_tickets(spark: SparkSession, args: Namespace) -> None:
    """Upsert one point per ticket from new summary files in the feed."""
    feed = read_feed(spark, args.feed, schemas.TICKET_FILES)
    collection = Collection(spark, args.collections, args.name)
    vectors.index_tickets(feed, collection, _load_encoder(spark, args), args.checkpoint)


@register_job("feed collections name checkpoint", "width")
def stream_points(spark: SparkSession, args: Namespace) -> None:
    """Apply new point upserts from the feed."""
    feed = read_feed(spark, args.feed, schemas.POINT_UPSERTS)
    upserts = spark.read.schema(feed.schema).parquet(
        args.feed, recursiveFileLookup=True
    )
    vectors.apply_point_writes(
        feed, _open_live_collection(args, upserts), args.checkpoint
    )


@register_job("feed output encoder checkpoint")
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Process new embedding requests from the feed."""
    feed = read_feed(spark, args.feed, schemas.EMBED_REQUESTS)
    vectors.serve_requests(
        feed, args.output, _load_encoder(spark, args), args.checkpoint
    )


@register_job("feed collections name output checkpoint", "top")
def stream_questions(spark: SparkSession, args: Namespace) -> None:
    """Search a collection for each new question in the feed."""
    feed = read_feed(spark, args.feed, schemas.SEARCH_QUESTIONS)
    collection = Collection(spark, args.collections, args.name)
    points = searchable_points(collection)
    ranking = Ranking(args.top, ["id"])
    dim = collection.dimension()
    vectors.answer_questions(feed, points, ranking, args.output, args.checkpoint, dim)


@register_job("query data", "output")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a folder of input tables."""
    return pkgutil.resolve_name(f"acervo.queries.{args.query}")(spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="acervo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, required_args, optional_args in _jobs:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for choices in required_args.split():
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in choices.split("|"):
                group.add_argument(f"--{option}", **OPTIONS[option])
        for option in optional_args.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("acervo").setLevel(logging.INFO)
    result = args.run(spark or get_session(f"acervo {args.run.__name__}"), args)
    if isinstance(result, Outcome):
        print(json.dumps(result.report))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=80)


def _build_transport(spark: SparkSession, args: Namespace) -> Transport:
    if not args.recorded_web:
        return HttpTransport(
            max_in_flight=args.max_in_flight, max_per_host=args.max_per_host
        )
    return RecordedTransport(
        spark.read.schema(schemas.FETCH_REPLIES).parquet(args.recorded_web)
    )


def _load_visits(
    spark: SparkSession, args: Namespace, transport: Transport
) -> DataFrame:
    if args.visits:
        return layers.index_pages(spark, args.visits).read()
    if args.index_pages:
        return spark.read.schema(schemas.INDEX_PAGES).parquet(args.index_pages)
    return crawling.visit_portals(_build_portals_df(spark, args), transport)


def _build_portals_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.createDataFrame([(url,) for url in args.portal], "url string")


def _get_layer_table(spark: SparkSession, args: Namespace) -> Table:
    if args.bronze:
        return layers.bronze_layer(spark, args.bronze)
    return layers.silver_layer(spark, args.silver)


def _models(spark: SparkSession, args: Namespace) -> DocumentModels:
    if args.stand_in_models:
        return DocumentModels.stand_ins(args.max_model_calls)
    if args.recorded_models:
        responses = spark.read.schema(schemas.MODEL_REPLIES).parquet(
            args.recorded_models
        )
        return DocumentModels.recorded(responses)
    headers = {
        name: os.environ[env_var]
        for name, env_var in _parse_key_value_pairs(args.secret_header).items()
    }
    max_in_flight = args.max_model_calls or MAX_IN_FLIGHT
    return DocumentModels.hosted(
        *args.hosted_models, HttpClient(headers), max_in_flight
    )


def _build_enrichment_job(spark: SparkSession, args: Namespace) -> EnrichmentJob:
    options = _parse_key_value_pairs(args.publish_option)
    publish = args.publish and partial(
        layers.sink_warehouse_append, connector=args.publish, **options
    )
    models = _models(spark, args)
    return EnrichmentJob(
        spark, args.ledger, args.warehouse, models, publish, args.retry_failures
    )


def _read_ticket_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.ticket_folder:
        return scan_json_documents(spark, args.ticket_folder)
    return spark.read.schema(schemas.TICKET_FILES).parquet(args.ticket_table)


def _load_encoder(spark: SparkSession, args: Namespace) -> Encoder:
    encoder_type, _, spec = args.encoder.partition(":")
    if encoder_type == "hashing":
        return HashingEncoder(int(spec))
    if encoder_type == "onnx":
        dim, _, model_dir = spec.partition(":")
        return OnnxEncoder(model_dir, int(dim))
    if encoder_type == "learnt":
        return CorpusEncoder.load(spark, spec)
    return pkgutil.resolve_name(args.encoder)


def _open_live_collection(args: Namespace, upserts: DataFrame) -> Collection:
    """Get or create the collection. The dimension defaults to the most common one in `upserts`."""
    collection = Collection(upserts.sparkSession, args.collections, args.name)
    if collection.info():
        return collection
    dim = args.width or most_common_dim(upserts)
    if dim is None:
        raise ValueError(
            f"no vector tells the width of collection {args.name}; use --width"
        )
    return collection.create_if_missing(dim)


def _parse_key_value_pairs(settings: Sequence[str] | None) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings or [])
