"""Fuzz tests for column expressions. All HTML and JSON is synthetic and mostly malformed."""

import json
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from acervo import matrices
from acervo.functions import markup, model_io, paths, strict_json, text
from tests import awkward
from tests.by_hand import basics, pages

HTML_FRAGMENTS = (
    "<article id=kb-article>|</article>|<div class='x rating-box-form'>|<DIV>|</div>"
    "|<ul>|</ul>|<li>|<p/>|<b>|</b>"
    '|<li class="Article">|</li>|<a href="/x?a&amp;b">|<a>|</a>|<pre>|</pre>|<br>|</br>'
    '|<img alt="a > b">|<!-- <li> -->|<script>"</div>"</script>| |\n|\t|a|é|&amp;|&#10;|1 < 2'
).split("|")


def evaluate(spark, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    return [
        row[1]
        for row in sorted(df.select("n", expression).collect(), key=lambda row: row[0])
    ]


def generate_mutations(document, count=3000):
    rng = random.Random(3)
    for _ in range(count):
        offset = rng.randrange(len(document) + 1)
        n_deleted = rng.randrange(3)
        insertion = "".join(rng.choices("{}[],:\"' 1e-.x", k=rng.randrange(3)))
        yield document[:offset] + insertion + document[offset + n_deleted :]


@pytest.fixture(scope="module")
def tag_soup():
    rng = random.Random(4)
    return ["".join(rng.choices(HTML_FRAGMENTS, k=50)) for _ in range(2000)]


def test_article_text_matches_reference_parser(spark, tag_soup):
    extracted = evaluate(spark, tag_soup, markup.article_text("value"))
    assert extracted == [pages.extract_article_text(page) for page in tag_soup]


def test_menu_items_match_reference_parser(spark, tag_soup):
    extracted = evaluate(spark, tag_soup, markup.extract_menu_items("value"))
    assert extracted == [pages.menu_items(page) for page in tag_soup]


def test_article_text_handles_truncation_deep_nesting_and_irregular_quoting(spark):
    cases = {
        "a<!-- never closed": "a",
        "a<script>never closed": "a",
        'a<a href="cut': "a",
        "<b>" * 50_000 + "a" + "</i>" * 50_000: "a",
        "<div class=rating-box-form title=x/>hidden</div>a": "a",
        "<div class='rating-box-form'/>a": "a",
        "<p title=it's>a</p ><![if x]><?pi?>b": "ab",
    }
    html_pages = [f"<article id = 'kb&#45;article'>{body}" for body in cases]
    assert evaluate(spark, html_pages, markup.article_text("value")) == list(
        cases.values()
    )


def test_article_text_supports_custom_selectors(spark):
    text_expr = markup.article_text(
        "value", markup.Selector("main"), markup.Selector("aside")
    )
    assert evaluate(spark, ["x<main>a<aside>b</aside>c</main>"], text_expr) == ["ac"]


def test_parse_object_validity_matches_reference_parser(spark):
    documents = list(generate_mutations('{"a": [1, -2.5e3, {"b": null}], "a": "x\\n"}'))
    accepted = evaluate(spark, documents, strict_json.parse_object("value").isNotNull())
    assert accepted == [
        isinstance(basics.parse_strict_json(document), dict) for document in documents
    ]


def test_parse_numbers_matches_reference_parser(spark):
    documents = list(generate_mutations("[1, -2.5e3, 0.25]"))
    parsed = evaluate(spark, documents, strict_json.parse_numbers("value"))
    assert parsed == [
        basics.as_numeric_list(basics.parse_strict_json(document))
        for document in documents
    ]


def test_embedding_is_parsed_only_from_well_formed_responses(spark):
    bodies = list(
        generate_mutations(
            json.dumps({"a": {"b": [1]}, "embedding": {"values": [1, 2], "c": 3}})
        )
    )
    has_vector = evaluate(
        spark, bodies, model_io.reply_vector(F.lit(200), "value").isNotNull()
    )
    values = [
        basics.get_nested_value(basics.parse_strict_json(body), "embedding", "values")
        for body in bodies
    ]
    assert [
        b
        for b, actual, v in zip(bodies, has_vector, values)
        if actual != bool(basics.as_numeric_list(v))
    ] == []


def test_slug_is_idempotent(spark):
    urls = [
        "".join(map(chr, range(start, start + 16))) for start in range(0, 0x870, 16)
    ]
    slugs_expr = F.array(paths.slug("value"), paths.slug(paths.slug("value")))
    assert evaluate(spark, urls, slugs_expr) == [[pages.slug(url)] * 2 for url in urls]


def test_strip_handles_unicode_whitespace_in_linear_time(spark):
    values = [
        "\u00a0\u2028\x85 a b\t\u3000\n",
        "\ufeff",
        "\u200b",
        " ",
        "a" + " " * 500_000 + "b",
    ]
    assert evaluate(spark, values, text.strip("value")) == [
        value.strip() for value in values
    ]


def test_extracts_items_from_standard_menu(spark):
    page = awkward.build_menu_html(
        awkward.item("https://kb.example/a/1", "Calcular"), main="Folha", sub="Férias"
    )
    entries = evaluate(spark, [page], markup.extract_menu_items("value"))
    assert entries == [[("Folha", "Férias", "Calcular", "https://kb.example/a/1")]]


@given(
    arrays(
        st.sampled_from([np.float32, np.float64]),
        array_shapes(min_dims=2, max_dims=2, min_side=2, max_side=20),
        elements=st.sampled_from([0.0, 1.5, -3.0]),
    )
)
def test_packed_vectors_round_trip(matrix):
    assert np.array_equal(matrices.to_matrix(matrices.pack(matrix)[1:]), matrix[1:])


def test_oversized_character_reference_does_not_fail_job(spark):
    oversized_ref, padded_ref = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    page = awkward.article(oversized_ref + padded_ref) + awkward.item(oversized_ref)
    assert evaluate(spark, [page], markup.article_text("value")) == ["\ufffdA"]
    assert evaluate(spark, [page], markup.extract_menu_items("value")["link"]) == [
        ["\ufffd"]
    ]


def test_embedding_is_null_on_float32_overflow(spark):
    bodies = [json.dumps({"embedding": {"values": [value]}}) for value in (0.5, 1e39)]
    assert evaluate(spark, bodies, model_io.reply_vector(F.lit(200), "value")) == [
        [0.5],
        None,
    ]
