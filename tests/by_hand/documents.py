"""Reference implementations for document enrichment, the control ledger and warehouse loads."""

import json
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from types import SimpleNamespace

from tests.by_hand import pages
from tests.by_hand.basics import (
    get_nested_value,
    group_by,
    is_valid_nonzero_vector,
    hashed,
    nulls_last,
    as_numeric_list,
    parse_strict_json,
)

ZERO_VECTOR = [0.0] * 768


def get_file_name(path):
    return path.split("/")[-1]


def decode(content):
    try:
        return (content or b"").decode()
    except UnicodeDecodeError:
        return ""


def get_text_blobs(data):
    return [
        blob for blob in data.silver_blobs if blob.blob_path.lower().endswith(".txt")
    ]


def get_nonblank_texts(data) -> dict[str, str]:
    texts = {blob.blob_path: decode(blob.content) for blob in get_text_blobs(data)}
    return {path: text for path, text in texts.items() if text.strip()}


@cache
def ledgered(data):
    return group_by(data.control_ledger, lambda entry: entry.file_name)


def get_pending_blobs(data):
    return [
        blob
        for blob in get_text_blobs(data)
        if get_file_name(blob.blob_path) not in ledgered(data)
    ]


def parse_model_response(response):
    if response.status is None or response.status >= 400:
        return None
    body = parse_strict_json(response.body)
    if response.endpoint == "embed":
        return as_numeric_list(get_nested_value(body, "embedding", "values")) or None
    return get_nested_value(
        body, "candidates", 0, "content", "parts", 0, "text", kind=str
    )


@cache
def latest(data, endpoint):
    responses = sorted(data.model_replies, key=lambda r: r.call_id)
    return {
        r.blob_path: parse_model_response(r)
        for r in responses
        if r.endpoint == endpoint
    }


def label(answer):
    return "legislacao" if "legisla" in (answer or "").lower() else "sistema"


def is_defaulted(answer):
    return not any(stem in (answer or "").lower() for stem in ("legisla", "sistema"))


def enrich_from_recorded_responses(data, blob):
    path, text = blob.blob_path, decode(blob.content)
    answer, vector = (
        text.strip() and latest(data, endpoint).get(path)
        for endpoint in ("classify", "embed")
    )
    return get_file_name(path), path, label(answer), vector or ZERO_VECTOR, text[:500]


def stand_ins(text):
    return "legislacao" if "licen" in text[:1000].lower() else "sistema", hashed(
        text, 768
    )


def pending(data):
    return [
        (b.blob_path, get_file_name(b.blob_path), len(b.content or b""))
        for b in get_pending_blobs(data)
    ]


def loaded(data):
    return [
        enrich_from_recorded_responses(data, blob) for blob in get_pending_blobs(data)
    ]


def expected_document_labels(data):
    texts = get_nonblank_texts(data)
    for blob in get_text_blobs(data):
        failed = blob.blob_path in texts and is_defaulted(
            latest(data, "classify").get(blob.blob_path)
        )
        yield blob.blob_path, enrich_from_recorded_responses(data, blob)[2], failed


def expected_document_embeddings(data):
    texts = get_nonblank_texts(data)
    for blob in get_text_blobs(data):
        failed = blob.blob_path in texts and not latest(data, "embed").get(
            blob.blob_path
        )
        yield blob.blob_path, enrich_from_recorded_responses(data, blob)[3], failed


def expected_counts_after_resume(data):
    new_keys = [row[:2] for row in loaded(data)]
    row_counts = Counter(
        [(row.file_name, row.blob_path) for row in data.warehouse_rows] + new_keys
    )
    ledger_counts = Counter(
        [entry.file_name for entry in data.control_ledger]
        + [name for name, _ in new_keys]
    )
    return [
        (name, path, n, ledger_counts[name]) for (name, path), n in row_counts.items()
    ]


def expected_daily_enrichment(data):
    texts = [
        (blob.blob_path, decode(blob.content), "waiting")
        for blob in get_text_blobs(data)
    ]
    for path, _, url, text in pages.expected_ingested_pages(data):
        texts.append((path, text, "extracted" if url is None else "crawled"))
    for path, text, origin in texts:
        if get_file_name(path) not in ledgered(data):
            yield get_file_name(path), path, *stand_ins(text), text[:500], origin


def backfilled(data):
    names = {row.file_name for row in data.warehouse_rows}
    paths = {row.blob_path for row in data.warehouse_rows}
    for blob in get_text_blobs(data):
        if (
            get_file_name(blob.blob_path) in ledgered(data)
            and blob.blob_path not in paths
        ):
            yield *enrich_from_recorded_responses(data, blob), (
                "namesake" if get_file_name(blob.blob_path) in names else "lost"
            )


def is_modified_since_processed(data, blob):
    entries = ledgered(data).get(get_file_name(blob.blob_path), [])
    processed_times = [entry.processed_at for entry in entries if entry.processed_at]
    return bool(processed_times) and blob.updated_at > max(processed_times)


def edited(data):
    existing_counts = Counter(row.blob_path for row in data.warehouse_rows)
    for blob in get_text_blobs(data):
        if is_modified_since_processed(data, blob):
            yield *enrich_from_recorded_responses(data, blob), existing_counts[
                blob.blob_path
            ]


def expected_updated_documents(data):
    def apply_updates(blobs, column, values):
        now = datetime.now(UTC)
        updates = {
            path: {column: value, "updated_at": now} for path, value in values.items()
        }
        return [
            SimpleNamespace(**vars(blob) | updates.get(blob.blob_path, {}))
            for blob in blobs
        ]

    replaced_pages = [
        row[:2] for row in pages.expected_refreshed_pages(data) if row[2] == "replaced"
    ]
    new_pages = {
        path: pages.simulate_fetch(data, url).html for path, url in replaced_pages
    }
    layers = SimpleNamespace(silver_blobs=data.silver_blobs)
    layers.bronze_blobs = apply_updates(data.bronze_blobs, "html", new_pages)
    stale = list(pages.expected_stale_texts(layers))
    new_texts = {path: text.encode() for path, _, text in stale}
    layers.silver_blobs = apply_updates(data.silver_blobs, "content", new_texts)
    origins = {
        path: "downloaded" if page in new_pages else "extracted"
        for path, page, _ in stale
    }
    existing_counts = Counter(row.blob_path for row in data.warehouse_rows)
    for blob in get_text_blobs(layers):
        path, text = blob.blob_path, decode(blob.content)
        if is_modified_since_processed(data, blob):
            row = get_file_name(path), path, *stand_ins(text), text[:500]
            yield *row, existing_counts[path], origins.get(path, "edited")


def stored_vector(row):
    values = as_numeric_list(parse_strict_json(row.embedding_json))
    return values if is_valid_nonzero_vector(values, 768) else None


def expected_embedding_repairs(data):
    for row in data.warehouse_rows:
        latest_vector = latest(data, "embed").get(row.blob_path)
        if stored_vector(row):
            outcome = "kept", stored_vector(row)
        elif not (row.text_preview or "").strip():
            outcome = "blank", None
        else:
            outcome = (
                ("repaired", latest_vector)
                if is_valid_nonzero_vector(latest_vector, 768)
                else ("broken", None)
            )
        yield row.file_name, row.blob_path, *outcome


def expected_document_points(data):
    def sort_key(row):
        return (
            nulls_last(row.classification),
            nulls_last(row.text_preview),
            row.embedding_json,
        )

    valid_by_path = group_by(
        filter(stored_vector, data.warehouse_rows), lambda row: row.blob_path
    )
    for point_id, path in enumerate(sorted(valid_by_path)):
        row = min(valid_by_path[path], key=sort_key)
        yield point_id, path, row.classification, row.text_preview, stored_vector(row)


def expected_model_requests(data):
    for path, text in get_nonblank_texts(data).items():
        prompt = (
            "Você é um classificador. Classifique o texto abaixo como 'legislacao' ou 'sistema'. "
            "Responda somente com o rótulo, sem explicações adicionais.\n\nTexto: "
        ) + text[:1000]
        label_request = {"contents": [{"parts": [{"text": prompt}]}]}
        embed_request = {
            "model": "models/text-embedding-004",
            "content": {"parts": [{"text": text}]},
        }
        json_options = {"ensure_ascii": False, "separators": (",", ":")}
        yield path, prompt, json.dumps(label_request, **json_options), json.dumps(
            embed_request, **json_options
        )


def expected_embedding_responses(data):
    return [
        (path, vector or ZERO_VECTOR, not vector)
        for path, vector in latest(data, "embed").items()
    ]


def expected_label_responses(data):
    return [
        (path, a, label(a), is_defaulted(a))
        for path, a in latest(data, "classify").items()
    ]


def expected_failure_rates(data):
    calls = {
        r.call_id: r for r in data.model_replies if r.endpoint in ("embed", "classify")
    }
    for key, responses in group_by(
        calls.values(), lambda r: (r.replied_at.date(), r.endpoint)
    ).items():
        errors = sum(
            response.status is None or response.status >= 400 for response in responses
        )
        values = [parse_model_response(response) for response in responses]
        fallbacks = (
            values.count(None) if key[1] == "embed" else sum(map(is_defaulted, values))
        )
        yield *key, len(responses), errors, fallbacks - errors, fallbacks / len(
            responses
        )


def expected_enriched_corpus(data):
    return [
        (d.doc_id, *stand_ins(d.text or ""), bool((d.text or "").strip()))
        for d in data.documents
    ]


def expected_corpus_embeddings(data):
    return [
        (d.doc_id, None if d.text is None else hashed(d.text, 64))
        for d in data.documents
    ]


def get_silver_text_blobs(data):
    return [
        blob for blob in get_text_blobs(data) if blob.blob_path.startswith("silver")
    ]


def expected_scanned_texts(data):
    return [
        (b.blob_path, get_file_name(b.blob_path), decode(b.content))
        for b in get_silver_text_blobs(data)
    ]


def manifest(data):
    return [
        (b.blob_path, get_file_name(b.blob_path), len(b.content or b""))
        for b in get_silver_text_blobs(data)
    ]


def expected_ledger_entries(data):
    return [tuple(vars(entry).values()) for entry in data.control_ledger]


def vanished(data):
    stored_paths = {blob.blob_path for blob in data.silver_blobs}
    return Counter(
        r.blob_path for r in data.warehouse_rows if r.blob_path not in stored_paths
    ).items()


def expected_label_response_counts(data):
    counts = Counter(
        text and text.strip().lower() for text in latest(data, "classify").values()
    )
    return [(text, label(text), is_defaulted(text), n) for text, n in counts.items()]


def expected_first_pending(data):
    return sorted(pending(data))[:5]


def expected_ledger_reconciliation(data):
    rows_by_name = group_by(data.warehouse_rows, lambda row: row.file_name)
    for name in (ledgered(data).keys() | rows_by_name.keys()) - {None}:
        entries, rows = ledgered(data).get(name, []), rows_by_name.get(name, [])
        n_paths = len({row.blob_path for row in rows})
        status_checks = {
            "not_loaded": not rows,
            "not_ledgered": not entries,
            "label_conflict": len(
                {row.classification for row in entries + rows} - {None}
            )
            > 1,
            "repeated": max(len(entries), len(rows)) > n_paths,
            "ok": True,
        }
        yield name, len(entries), len(rows), n_paths, next(
            filter(status_checks.get, status_checks)
        )
