"""Tests for the HTTP transport, hosted models and encoders, using in-process fakes."""

import os
from collections import Counter
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from acervo.backends.encoders import HashingEncoder, ModelEncoder
from acervo.backends.http import HttpClient
from acervo.backends.models import DocumentModels, KeywordLabeller, LocalEmbedder
from acervo.backends.transports import HttpTransport
from acervo.operators import crawl
from acervo.operators.crawl import fetch_pages, follow_links, read_links, visit_portals
from acervo.operators.enrich import embed_corpus, enrich_documents
from acervo.operators.requests import embed_text_batches
from tests.by_hand.basics import hashed
from tests.fakes import (
    FakeHostedModels,
    CyclicLinksHttpClient,
    ScriptedHttpClient,
    SlowHttpClient,
    SpyEncoder,
    max_concurrent_requests,
    append_log_entry,
    recorded,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Dummy credential, used only in tests.
HEADERS = {"x-key": "made-up-secret"}


@pytest.fixture
def log(tmp_path):
    return tmp_path / "calls"


def client(session_cls, log):
    return HttpClient(
        HEADERS, backoff_seconds=0, open_session=partial(session_cls, log)
    )


def make_string_column_df(spark, column_name, *values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def test_http_transport_retries_until_status_200(spark, log):
    response_sequences = ["200", "204-204-404-404-404-200", "500-x-200", "x-x-x-x-x"]
    urls_df = make_string_column_df(
        spark, "url", *(f"http://h/{sequence}" for sequence in response_sequences)
    )
    transport = HttpTransport(client(ScriptedHttpClient, log))
    downloads_df = fetch_pages(urls_df, transport).where("attempts > 0")
    assert [row[1:] for row in collect_sorted_rows(downloads_df)] == [
        (True, 1, 200, "página http://h/200", None),
        (False, 5, 404, None, None),
        (True, 3, 200, "página http://h/500-x-200", None),
        (False, 5, None, None, "ConnectionError"),
    ]
    assert len(recorded(log)) == 14
    assert "made-up-secret" not in get_physical_plan(downloads_df)


def test_concurrent_downloads_return_the_correct_page_per_url(spark, log):
    urls_df = spark.range(1300).selectExpr("concat('http://h/', id, '/200') AS url")
    downloads_df = fetch_pages(
        urls_df, HttpTransport(client(ScriptedHttpClient, log), max_in_flight=16)
    )
    assert downloads_df.where("html = concat('página ', url)").count() == 1300


def test_download_concurrency_is_limited_globally_and_per_host(spark, log):
    host_expr = "if(id % 3 = 0, 'busy', string(id))"
    urls_df = spark.range(150).selectExpr(
        f"concat('http://', {host_expr}, '/', id) AS url"
    )
    transport = HttpTransport(
        client(SlowHttpClient, log), max_in_flight=10, max_per_host=3
    )
    assert len(collect_sorted_rows(fetch_pages(urls_df, transport))) == 150
    assert (
        max_concurrent_requests(log) <= 10
        and 1 < max_concurrent_requests(log, "busy") <= 3
    )


def test_model_call_concurrency_is_limited(spark, log):
    documents_df = spark.range(0, 60, numPartitions=8).selectExpr("string(id) AS text")
    models = DocumentModels.hosted(
        "label", "embed", client(SlowHttpClient, log), max_in_flight=6
    )
    assert len(collect_sorted_rows(enrich_documents(documents_df, models))) == 60
    assert 1 < max_concurrent_requests(log) <= 6


def test_http_crawl_requests_each_url_once(spark, log):
    fetch_links = partial(
        read_links, transport=HttpTransport(client(CyclicLinksHttpClient, log))
    )
    with patch.object(crawl, "LEVELS_PER_PLAN", 2):
        crawled_df = follow_links(
            make_string_column_df(spark, "url", "http://h/0"), fetch_links
        )
    assert collect_sorted_rows(crawled_df, "url", "depth") == [
        (f"http://h/{n}", n) for n in range(5)
    ]
    assert recorded(log) == [f"http://h/{n}" for n in range(5)]


def test_portal_requests_are_not_retried(spark, log):
    portals_df = make_string_column_df(
        spark, "url", "http://h/500-200", "http://h/200", "http://h/200"
    )
    visits_df = visit_portals(
        portals_df, HttpTransport(client(ScriptedHttpClient, log))
    )
    assert collect_sorted_rows(visits_df, "index_id", "status") == [(0, 200), (1, 500)]
    assert len(recorded(log)) == 2


def test_hosted_models_are_called_once_and_fail_independently(spark, log):
    documents_df = make_string_column_df(
        spark, "text", None, " \n", "break embed", "break label", "x" * 1500
    )
    models = DocumentModels.hosted("label", "embed", client(FakeHostedModels, log))
    enriched_df = enrich_documents(documents_df, models)
    columns = (
        "text",
        "classification",
        "embedding",
        "label_failed",
        "embedding_failed",
    )
    assert [row[1:] for row in collect_sorted_rows(enriched_df, *columns)] == [
        ("sistema", [0] * 768, False, False),
        ("sistema", [0] * 768, False, False),
        ("legislacao", [0] * 768, False, True),
        ("sistema", [11, 0.5], True, False),
        ("legislacao", [1500, 0.5], False, False),
    ]
    assert Counter(url for url, _ in recorded(log)) == {"label": 3, "embed": 3}
    assert any(text.endswith("Texto: " + "x" * 1000) for _, text in recorded(log))


def test_local_embedder_failure_preserves_label(spark, log):
    models = DocumentModels(
        KeywordLabeller("poison"), LocalEmbedder(SpyEncoder(log, 768))
    )
    enriched_df = enrich_documents(
        make_string_column_df(spark, "text", "", "fine", "poison").coalesce(1), models
    )
    assert collect_sorted_rows(
        enriched_df, "text", "classification", "embedding_failed"
    ) == [
        ("", "sistema", False),
        ("fine", "sistema", False),
        ("poison", "legislacao", True),
    ]
    assert recorded(log) == [["fine"], ["poison"]]


def test_embed_corpus_propagates_encoder_errors(spark, log):
    with pytest.raises(Exception, match="the encoder failed"):
        embed_corpus(
            make_string_column_df(spark, "text", "poison"), SpyEncoder(log)
        ).collect()


def test_model_is_loaded_once_per_worker(spark, log):
    def load_model():
        append_log_entry(log, os.getpid())
        return lambda texts, max_tokens: [[len(text)] for text in texts]

    corpus_df = spark.range(0, 400, numPartitions=80).selectExpr("string(id) AS text")
    embedded_rows = collect_sorted_rows(
        embed_corpus(corpus_df, ModelEncoder(1, load_model), batch_size=2)
    )
    assert all(vector == [len(text)] for text, vector in embedded_rows)
    assert max(Counter(recorded(log)).values()) == 1


def test_request_texts_are_encoded_in_batches_of_eight(spark, log):
    text_lists = [
        [f"text {size} {n}" for n in range(size)] for size in (0, 1, 8, 9, 30)
    ]
    requests_df = spark.createDataFrame(
        [(texts,) for texts in text_lists], "texts array<string>"
    )
    for texts, vectors, _ in collect_sorted_rows(
        embed_text_batches(requests_df.coalesce(1), SpyEncoder(log))
    ):
        assert np.allclose(vectors, [hashed(text, 64) for text in texts])
    assert [len(batch) for batch in recorded(log)] == [8] * 6


@given(st.text(), st.sampled_from([None, 2]))
def test_hashing_encoder_tokenizes_by_unicode_category(text, max_tokens):
    assert np.allclose(
        HashingEncoder(16).encode([text], max_tokens), hashed(text, 16, max_tokens)
    )
