"""Tests for point-in-time URL filtering of crawl captures. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import pytest

from acervo.llm.url_filter import ACTIONS, classify_captures, validity_intervals
from tests.awkward import at
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

FILTER_ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def verdict(url: str, fetched_at, entries: list[tuple]) -> tuple:
    """Return `(blocked, pattern)` for the most specific matching entry active at fetch time."""
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or at(999))
    ):
        if entry[2] <= fetched_at:
            latest_entries[entry[0]] = entry
    parsed_url, matches = urlsplit(url), []
    for pattern, action, _, expires_at in latest_entries.values():
        domain, slash, path = pattern.partition("/")
        is_active = action != "remove" and (
            expires_at is None or fetched_at < expires_at
        )
        path_matches = f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        if (
            is_active
            and path_matches
            and f".{parsed_url.hostname}".endswith(f".{domain}")
        ):
            matches.append((len(domain), len(path), action == "block", pattern))
    return max(matches)[2:] if matches else (False, None)


@pytest.mark.parametrize("n_epochs", [1, 7])
def test_classification_matches_filter_list_replay(spark, n_epochs):
    choice = random.Random(n_epochs).choice
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.example"]
    patterns = [
        host + path
        for host in hosts
        for path in ("", "/shop", "/shop/cart", "/shopping")
    ]

    def random_timestamp():
        return at(choice(range(30)))

    entries = [
        (
            choice(patterns),
            choice(ACTIONS),
            random_timestamp(),
            choice([None, random_timestamp()]),
        )
        for _ in range(120)
    ]
    urls = [
        f"https://{choice(patterns) if n % 3 else patterns[0]}?q=/shop"
        for n in range(600)
    ]
    captures = [(n, url, random_timestamp()) for n, url in enumerate(urls)]
    classified_df = classify_captures(
        spark.createDataFrame(captures, CAPTURES_SCHEMA),
        spark.createDataFrame(entries * 2, FILTER_ENTRIES_SCHEMA),
        n_epochs=n_epochs,
    )
    expected = [
        (n, *verdict(url, fetched_at, entries)) for n, url, fetched_at in captures
    ]
    assert_same_rows(
        collect_sorted_rows(classified_df, "page_id", "blocked", "pattern"), expected
    )
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Window", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_entries_and_captures(spark):
    entries = [("HTTP://Bad.Example./", " Block ", at(1), None)]
    entries += [("bad.example", "remove", at(5), None)]
    entries += [("bad.example", "allow", at(1), None), ("[::1]", "block", at(1), at(3))]
    entries += [
        (None, "block", at(1), None),
        ("", "block", at(1), None),
        ("c", None, at(1), None),
    ]
    entries += [
        ("c", "block", None, None),
        ("c", "ban", at(1), None),
        ("c", "block", at(2), at(2)),
    ]
    entries = spark.createDataFrame(entries, FILTER_ENTRIES_SCHEMA)
    assert collect_sorted_rows(validity_intervals(entries)) == [
        ("[::1]", "block", at(1), at(3)),
        ("bad.example", "block", at(1), at(5)),
    ]
    blocked_urls = [
        "https://u:p@WWW.bad.example:8080/x#y",
        "bad.example",
        "http://[::1]:80/",
    ]
    blocked_urls += ["http://" + "a." * 5000 + "bad.example" + "/b" * 5000]
    allowed_urls = [
        None,
        "",
        "http://c/",
        "http://good.example/bad.example",
        "http://bad.example@good/",
    ]
    rows = [(n, url, at(1)) for n, url in enumerate(blocked_urls + allowed_urls)]
    rows += [
        (20, "bad.example", None),
        (21, "bad.example", at(5)),
        (None, "bad.example", at(0)),
    ]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows * 2, CAPTURES_SCHEMA)
    )
    classified_df = classify_captures(
        captures_df.withColumn("pattern", captures_df["url"]), entries
    )
    expected = [(n, n is not None and n < len(blocked_urls)) for n, *_ in rows]
    assert_same_rows(collect_sorted_rows(classified_df, "page_id", "blocked"), expected)
    assert set(
        collect_sorted_rows(classify_captures(captures_df, entries.limit(0)), "blocked")
    ) == {(False,)}
    assert collect_sorted_rows(classify_captures(captures_df.limit(0), entries)) == []
