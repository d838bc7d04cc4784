"""Expected results for ticket files, snapshots, collections and embedding requests."""

import json
import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tests.by_hand import documents, pages
from tests.by_hand.basics import (
    get_nested_value,
    group_by,
    is_valid_nonzero_vector,
    hashed,
    is_valid_vector,
    parse_strict_json,
    l2_normalize,
    words,
)

RUN_EPOCH_SECONDS = 1_750_000_000
SUMMARY_KEYS = "pergunta_principal analise_pergunta orientacao_fornecida status_resolucao roteiro_resolucao"
PASSAGE_TEMPLATE = (
    "Para resolver dúvidas que se parecam com essa pergunta: {0}\n"
    "Você deve analisar que: {1}\n"
    "E nossos atendentes humanos forneceram a seguinte orientação: {2}\n"
    "Para resolver ela nós temos esse possível roteiro de Resoulção: {4}"
    "E como status da resolução temos: {3}"
)


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def parse_ticket_file(file):
    envelope = get_nested_value(parse_strict_json(file.raw_json), kind=dict)
    body = get_nested_value(envelope, "response", "body")
    arguments = get_nested_value(
        body,
        "choices",
        0,
        "message",
        "tool_calls",
        0,
        "function",
        "arguments",
        kind=str,
    )
    summary = get_nested_value(parse_strict_json(arguments), kind=dict)
    parse_steps = {"bad_file": envelope, "no_call": arguments, "bad_arguments": summary}
    errors = [(reason, None) for reason, value in parse_steps.items() if value is None]
    values = summary or {}
    errors += [
        ("missing_field", key) for key in SUMMARY_KEYS.split() if key not in values
    ]
    errors += [
        ("empty_field", key) for key in SUMMARY_KEYS.split() if not values.get(key)
    ]
    fields = [as_text(values.get(key)) for key in SUMMARY_KEYS.split()]
    return SimpleNamespace(
        **vars(file),
        envelope=envelope,
        body=body,
        custom_id=get_nested_value(envelope, "custom_id", kind=str),
        parsed=summary is not None,
        fields=fields,
        status=(fields[3] or "").strip().lower() or None,
        faults=errors,
        texto=None if errors else PASSAGE_TEMPLATE.format(*fields),
    )


@cache
def files(data):
    return [
        parse_ticket_file(file)
        for file in data.ticket_files
        if file.source_file.endswith(".json")
    ]


def get_files_with_passage(data):
    return [file for file in files(data) if file.texto]


def expected_scanned_files(data):
    for file in files(data):
        keys = None if file.envelope is None else sorted(file.envelope)
        yield file.source_file, file.raw_json, file.custom_id, keys


def fields(data):
    return [(file.source_file, file.parsed, *file.fields) for file in files(data)]


def passages(data):
    return [(file.source_file, file.texto) for file in files(data)]


def quarantined(data):
    return [(file.source_file, *file.faults[0]) for file in files(data) if file.faults]


def compute_length_stats(rows):
    lengths = [len(row.texto) for row in rows if row.texto is not None]
    mean = round(Fraction(sum(lengths), len(lengths))) if lengths else None
    return len(lengths), len(rows) - len(lengths), mean


def expected_current_length_stats(data):
    return [compute_length_stats(files(data))]


def expected_weekly_statuses(data):
    def get_week_start(file):
        return file.modified_at.date() - timedelta(file.modified_at.weekday())

    for week, week_files in group_by(
        (file for file in files(data) if file.parsed), get_week_start
    ).items():
        for status, status_files in group_by(
            week_files, lambda file: file.status
        ).items():
            n_tickets = len({file.custom_id for file in status_files} - {None})
            yield week, status, len(status_files), n_tickets, len(status_files) / len(
                week_files
            )


def expected_token_usage(data):
    def sum_tokens(group):
        usage_keys = ("prompt_tokens", "completion_tokens")
        return [
            sum(
                get_nested_value(file.body, "usage", key, kind=int) or 0
                for file in group
            )
            for key in usage_keys
        ]

    def get_day_and_model(file):
        return file.modified_at.date(), get_nested_value(file.body, "model", kind=str)

    for (day, model), group in group_by(files(data), get_day_and_model).items():
        if model is not None:
            yield day, model, len(group), *sum_tokens(group), sum(
                sum_tokens([f for f in group if f.faults])
            )


def expected_stage_counts(data):
    stages = {
        "links": pages.expected_article_links(data),
        "ledgered": data.control_ledger,
        "listed": documents.get_text_blobs(data),
        "pending": documents.pending(data),
        "ticket_files": files(data),
        "passages": get_files_with_passage(data),
    }
    return [(name, len(rows)) for name, rows in stages.items()]


def get_sorted_snapshot_rows(data):
    return sorted(
        data.ticket_snapshots, key=lambda row: (row.snapshot_ts, row.source_file)
    )


def snapshots(data):
    return group_by(get_sorted_snapshot_rows(data), lambda row: row.snapshot_ts)


def get_current_tickets(data) -> dict:
    """Return the latest row per ticket, dropping it if its embedding is invalid or zero."""
    latest = {
        row.custom_id: row
        for row in get_sorted_snapshot_rows(data)
        if row.custom_id is not None
    }
    return {
        ticket_id: row
        for ticket_id, row in sorted(latest.items())
        if is_valid_nonzero_vector(row.embeddings)
    }


def width(row):
    return None if row.embeddings is None else len(row.embeddings)


def gold(data):
    return [
        (RUN_EPOCH_SECONDS, f.source_file, f.custom_id, f.texto, hashed(f.texto, 64))
        for f in get_files_with_passage(data)
    ]


def expected_incremental_snapshot(data):
    previous = {row.source_file: row for row in get_sorted_snapshot_rows(data)}
    for file in files(data):
        row = previous.get(file.source_file)
        is_valid = row and row.texto is not None and is_valid_vector(row.embeddings, 64)
        if is_valid and file.modified_at.timestamp() <= row.snapshot_ts:
            yield file.source_file, "reused", row.texto, row.embeddings
        elif file.texto:
            yield file.source_file, "redone" if row else "new", file.texto, hashed(
                file.texto, 64
            )


def collection(data, new_rows=()):
    rows = [
        (row.snapshot_ts, row.source_file, row.embeddings, row.texto)
        for row in get_sorted_snapshot_rows(data)
    ]
    valid_rows = sorted(row for row in [*rows, *new_rows] if is_valid_vector(row[2]))
    same_dim_rows = [row for row in valid_rows if len(row[2]) == len(valid_rows[0][2])]
    return [(point_id, *row) for point_id, row in enumerate(same_dim_rows)]


def expected_refreshed_collection(data):
    return collection(
        data, [(ts, file, vector, text) for ts, file, _, text, vector in gold(data)]
    )


def expected_latest_file_per_ticket(data):
    def get_ticket_key(file):
        return file.source_file if file.custom_id is None else file.custom_id

    for ticket_key, versions in group_by(
        get_files_with_passage(data), get_ticket_key
    ).items():
        file = max(versions, key=lambda file: (file.modified_at, file.source_file))
        yield ticket_key, file.source_file, file.modified_at, file.texto, hashed(
            file.texto, 64
        )


def expected_snapshot_length_stats(data):
    return [
        (snapshot_ts, *compute_length_stats(rows))
        for snapshot_ts, rows in snapshots(data).items()
    ]


def expected_snapshot_previews(data):
    for snapshot_ts, rows in snapshots(data).items():
        for rank, row in zip((1, 2, 3), (row for row in rows if row.texto is not None)):
            yield snapshot_ts, rank, row.source_file, row.texto[:100] + "..."


def expected_embedding_shapes(data):
    for snapshot_ts, rows in snapshots(data).items():
        vectors = [row.embeddings for row in rows if row.embeddings is not None]
        dims = sorted(map(len, vectors)) or [None]
        n_invalid = sum(
            bool(vector) and not is_valid_vector(vector) for vector in vectors
        )
        n_zero = sum(set(vector) == {0} for vector in vectors)
        yield snapshot_ts, len(rows), len(vectors), dims[0], dims[-1], n_invalid, n_zero


def expected_snapshot_rows(data):
    return [
        (*list(vars(row).values())[:5], width(row)) for row in data.ticket_snapshots
    ]


def expected_latest_versions(data):
    def get_ticket_key(row):
        return row.custom_id, row.source_file if row.custom_id is None else None

    for rows in group_by(get_sorted_snapshot_rows(data), get_ticket_key).values():
        latest = rows[-1]
        history = (
            rows[0].snapshot_ts,
            len(rows),
            len({r.source_file for r in rows}),
        )
        yield latest.snapshot_ts, latest.source_file, latest.custom_id, latest.texto, width(
            latest
        ), *history


def expected_snapshot_diffs(data):
    by_snapshot = {
        snapshot_ts: {row.source_file: row for row in rows}
        for snapshot_ts, rows in snapshots(data).items()
    }
    for (previous_ts, old), (snapshot_ts, new) in pairwise(by_snapshot.items()):
        for file in old.keys() | new.keys():
            if file not in old or file not in new:
                yield snapshot_ts, file, previous_ts, (
                    "added" if file in new else "removed"
                )
            elif old[file].texto != new[file].texto:
                yield snapshot_ts, file, previous_ts, "rewritten"
            elif repr(old[file].embeddings) != repr(new[file].embeddings):
                yield snapshot_ts, file, previous_ts, "reembedded"


def pruned(data):
    latest_row_counts = Counter(
        {
            row.source_file: row.snapshot_ts for row in get_sorted_snapshot_rows(data)
        }.values()
    )
    recent_snapshots = list(snapshots(data))[-3:]
    return [
        (ts, len(rows), len(rows) if ts in recent_snapshots else latest_row_counts[ts])
        for ts, rows in snapshots(data).items()
    ]


def expected_embedding_drift(data):
    previous_centroid = None
    for snapshot_ts, rows in snapshots(data).items():
        if vectors := [
            row.embeddings for row in rows if is_valid_nonzero_vector(row.embeddings)
        ]:
            centroid = l2_normalize(vectors).mean(axis=0)
            drift = (
                None
                if previous_centroid is None
                else math.dist(centroid, previous_centroid)
            )
            yield snapshot_ts, len(vectors), float(np.linalg.norm(centroid)), drift
            previous_centroid = centroid


def expected_upserted_points(data):
    valid_upserts = {
        row.upsert_id: row
        for row in data.point_upserts
        if is_valid_vector(row.vector, 64)
    }
    for point_id, upserts in group_by(
        valid_upserts.values(), lambda row: row.point_id
    ).items():
        latest = max(upserts, key=lambda row: (row.batch_no, row.upsert_id))
        yield point_id, latest.upsert_id, latest.vector, latest.payload, len(upserts)


def expected_point_contents(data):
    for *point, payload, _ in expected_upserted_points(data):
        yield *point, get_nested_value(parse_strict_json(payload), "Conteúdo", kind=str)


def expected_migrated_points(data):
    for point_id, upsert_id, _, content in expected_point_contents(data):
        vector = hashed(content or "", 1024)
        yield point_id, upsert_id, vector, content, any(vector)


def parse_request_texts(data) -> dict:
    texts_by_request = {
        r.request_id: get_nested_value(parse_strict_json(r.body), "texts", kind=list)
        for r in data.embed_requests
    }
    return {
        request_id: (
            texts if all(isinstance(text, str) for text in texts or []) else None
        )
        for request_id, texts in texts_by_request.items()
    }


def expected_request_responses(data):
    for request_id, texts in parse_request_texts(data).items():
        yield request_id, texts is not None, texts and [
            hashed(text, 64, 8192) for text in texts
        ]


def expected_request_embeddings(data):
    for request_id, texts in parse_request_texts(data).items():
        for pos, text in enumerate(texts or []):
            yield request_id, pos, hashed(text, 64, 8192), len(words(text)) > 8192
