"""Reference implementations for the crawler and catalog, built on a minimal HTML tree."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from types import SimpleNamespace

from tests.by_hand.basics import group_by, is_letter_or_number, nulls_last


@dataclass(eq=False)
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    ancestors: tuple = ()
    children: list = field(default_factory=list)

    def find(self, tag):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                yield from child.find(tag)

    def has_class(self, class_name):
        return class_name in self.attributes.get("class", "").split()

    def text(self, skip=()):
        included = [child for child in self.children if child not in skip]
        return "".join(
            child if isinstance(child, str) else child.text(skip) for child in included
        )


class TreeBuilder(HTMLParser):
    """Build a node tree from `HTMLParser` events, following the text extraction rules."""

    CDATA_CONTENT_ELEMENTS, RCDATA_CONTENT_ELEMENTS = ("script", "style"), ()

    def __init__(self):
        super().__init__()
        self.stack, self.piece = [Node()], ""

    def handle_data(self, data):
        if self.stack[-1].tag not in self.CDATA_CONTENT_ELEMENTS:
            self.piece += data

    def end_piece(self, *_):
        text, self.piece = self.piece, ""
        is_preformatted = any(node.tag in ("pre", "textarea") for node in self.stack)
        if text and not text.strip(" \t\r\n\f") and not is_preformatted:
            text = "\n" if "\n" in text else " "
        self.stack[-1].children.append(text)

    handle_comment = handle_decl = handle_pi = end_piece

    def handle_startendtag(self, tag, attrs):
        self.end_piece()
        attributes = {name: value or "" for name, value in attrs}
        self.stack[-1].children.append(
            Node(tag, attributes, tuple(reversed(self.stack)))
        )

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "meta"):
            self.stack.append(self.stack[-1].children[-1])

    def handle_endtag(self, tag):
        self.end_piece()
        matching_depths = [
            depth for depth, node in enumerate(self.stack) if node.tag == tag
        ]
        if matching_depths:
            del self.stack[matching_depths[-1] :]


@cache
def parse(page: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(page or "")
    builder.close()
    builder.end_piece()
    return builder.stack[0]


def extract_article_text(page: str | None) -> str:
    for node in parse(page).find("article"):
        if node.attributes.get("id") == "kb-article":
            return node.text(
                [div for div in node.find("div") if div.has_class("rating-box-form")]
            )
    return ""


def menu_items(page: str | None) -> list[tuple]:
    def find_first_anchor(nodes):
        return next((anchor for node in nodes for anchor in node.find("a")), None)

    items = []
    for node in parse(page).find("li"):
        if node.has_class("Article"):
            main, sub, item_anchor = map(
                find_first_anchor, (node.ancestors[3:4], node.ancestors[1:2], [node])
            )
            link = item_anchor and item_anchor.attributes.get("href")
            items.append((main and main.text(), sub and sub.text(), node.text(), link))
    return items


def slug(url):
    return "".join(c for c in url if is_letter_or_number(c) or c in "-_")


def bronze_path(url):
    return f"bronze/{slug(url)}/{slug(url)}.html"


def get_silver_path(path):
    return f"silver/{path.split('/')[-1][:-5]}.txt"


def host(url):
    return (
        re.split("[/?#:]", url.split("://", 1)[1])[0].lower() if "://" in url else None
    )


def get_bronze_pages(data):
    return [
        blob for blob in data.bronze_blobs if blob.blob_path.lower().endswith(".html")
    ]


def visits(data):
    successful_pages = [page for page in data.index_pages if page.status == 200]
    return sorted(successful_pages, key=lambda page: (page.fetched_at, page.index_id))


def get_latest_index_pages(data):
    return list({page.url: page for page in visits(data)}.values())


def get_link_metadata(page) -> dict:
    """Map each link on a page to the category, subcategory and title of its first occurrence."""
    return {
        link: metadata
        for *metadata, link in reversed(menu_items(page.html))
        if link is not None
    }


def get_ordered_links(data) -> list[str]:
    ordered = sorted(expected_article_links(data), key=lambda row: row[:2])
    return list(dict.fromkeys(row[-1] for row in ordered if row[-1] is not None))


@cache
def web(data):
    return {
        (response.url, response.attempt): response for response in data.fetch_replies
    }


def simulate_fetch(data, url):
    for attempt in range(1, 6):
        response = web(data).get((url, attempt))
        if response and response.status == 200:
            return SimpleNamespace(
                ok=True, attempts=attempt, status=200, html=response.body or ""
            )
    return SimpleNamespace(
        ok=False, attempts=5, status=response and response.status, html=None
    )


def get_distinct_urls(data):
    return sorted({response.url for response in data.fetch_replies})


def expected_article_links(data):
    return [
        (page.index_id, pos, *entry)
        for page in visits(data)
        for pos, entry in enumerate(menu_items(page.html))
    ]


def expected_article_texts(data):
    return [
        (page.blob_path, extract_article_text(page.html))
        for page in get_bronze_pages(data)
    ]


def expected_layer_keys(data):
    return [
        (url, slug(url), bronze_path(url), f"silver/{slug(url)}.txt")
        for url in get_distinct_urls(data)
    ]


def downloads(data):
    return [
        (url, *vars(simulate_fetch(data, url)).values())
        for url in get_distinct_urls(data)
    ]


def expected_health_by_host(data):
    for hostname, urls in group_by(get_distinct_urls(data), host).items():
        results = [simulate_fetch(data, url) for url in urls]
        n_ok = sum(r.ok for r in results)
        n_first_attempt = sum(r.ok and r.attempts == 1 for r in results)
        yield hostname, len(urls), n_ok, n_first_attempt, sum(
            r.attempts for r in results
        ), n_ok / len(urls)


def expected_hourly_response_counts(data):
    def get_hour_and_host(response):
        return response.replied_at.replace(minute=0, second=0, microsecond=0), host(
            response.url
        )

    for key, responses in group_by(web(data).values(), get_hour_and_host).items():
        statuses = [response.status for response in responses]
        yield *key, len(statuses), statuses.count(200), statuses.count(
            429
        ), statuses.count(None)


def expected_portal_visits(data):
    stored_paths = {blob.blob_path for blob in data.bronze_blobs}
    first_attempts = {r.url: r for r in data.portal_replies if r.attempt == 1}
    for url in {row.url for row in data.index_pages + data.portal_replies}:
        status = first_attempts[url].status if url in first_attempts else None
        page = first_attempts[url].body or "" if status == 200 else None
        links = [link for *_, link in menu_items(page)]
        pending = {
            bronze_path(link) for link in links if link is not None
        } - stored_paths
        yield url, status, page, len(links), len(pending)


def crawl(data):
    stored_paths = {blob.blob_path for blob in data.bronze_blobs}
    for path, (url, *_) in group_by(get_ordered_links(data), bronze_path).items():
        result = simulate_fetch(data, url)
        outcome = "stored" if result.ok else "failed", result.attempts, result.html
        yield path, url, *(("exists", 0, None) if path in stored_paths else outcome)


def expected_next_downloads(data):
    positions = {
        row[-1]: row[:2]
        for row in sorted(expected_article_links(data), key=lambda r: r[:2])[::-1]
    }
    missing = [
        (url, path) for path, url, outcome, *_ in crawl(data) if outcome != "exists"
    ]
    return [
        (rank, *positions[url], url, path)
        for rank, (url, path) in enumerate(missing[:10], 1)
    ]


def select_source_page_per_target(data, pages, sort_key) -> dict:
    existing = {blob.blob_path for blob in data.silver_blobs}
    candidates = group_by(pages, lambda page: get_silver_path(page.blob_path))
    return {
        path: min(candidates[path], key=sort_key)
        for path in candidates.keys() - existing
    }


def expected_extraction_backlog(data):
    sources = select_source_page_per_target(
        data, get_bronze_pages(data), lambda page: page.blob_path
    )
    return [(path, page.blob_path, page.updated_at) for path, page in sources.items()]


def extracted(data, sort_key=lambda page: page.blob_path):
    sources = select_source_page_per_target(data, get_bronze_pages(data), sort_key)
    return [
        (path, page.blob_path, extract_article_text(page.html))
        for path, page in sources.items()
    ]


def expected_earliest_page_extractions(data):
    return extracted(data, lambda page: (page.updated_at, page.blob_path))


def expected_ingested_pages(data):
    new_pages = [
        SimpleNamespace(blob_path=path, url=url, html=page)
        for path, url, outcome, _, page in crawl(data)
        if outcome == "stored"
    ]
    for path, page in select_source_page_per_target(
        data, get_bronze_pages(data) + new_pages, lambda p: p.blob_path
    ).items():
        yield path, page.blob_path, getattr(page, "url", None), extract_article_text(
            page.html
        )


def expected_refreshed_pages(data):
    urls_by_path = group_by(get_distinct_urls(data), bronze_path)
    for blob in data.bronze_blobs:
        for url in urls_by_path.get(blob.blob_path, [])[:1]:
            old = extract_article_text(blob.html)
            new = extract_article_text(simulate_fetch(data, url).html)
            outcome = "failed" if not new else "unchanged" if new == old else "replaced"
            yield blob.blob_path, url, outcome, new or old


def expected_crawled_links(data):
    frontier = dict.fromkeys(get_ordered_links(data))
    visited = set()
    depth = 0
    while frontier:
        visited |= frontier.keys()
        next_frontier = {}
        for url in sorted(frontier):
            result = simulate_fetch(data, url)
            yield url, depth, frontier[url], result.ok
            for anchor in parse(result.html).find("a"):
                link = anchor.attributes.get("href", "")
                if re.match("https?://", link) and link not in visited:
                    next_frontier.setdefault(link, url)
        frontier, depth = next_frontier, depth + 1


def expected_dead_links(data):
    links = {
        (anchor.attributes.get("href", ""), page.blob_path)
        for page in get_bronze_pages(data)
        for anchor in parse(page.html).find("a")
    }
    for url, references in group_by(links, lambda link: link[0]).items():
        if re.match("https?://", url) and not simulate_fetch(data, url).ok:
            yield url, len(references), min(references)[1], simulate_fetch(
                data, url
            ).status


def expected_stale_texts(data):
    sources = group_by(
        get_bronze_pages(data), lambda page: get_silver_path(page.blob_path)
    )
    for blob in data.silver_blobs:
        for page in sorted(
            sources.get(blob.blob_path, []), key=lambda page: page.blob_path
        )[:1]:
            text = extract_article_text(page.html)
            if page.updated_at > blob.updated_at and text.encode() != blob.content:
                yield blob.blob_path, page.blob_path, text


def expected_key_collisions(data):
    groups = group_by(get_ordered_links(data), slug).items()
    return [
        (url, key, len(urls), url == urls[0])
        for key, urls in groups
        if urls[1:]
        for url in urls
    ]


def expected_link_changes(data):
    for portal, pages in group_by(visits(data), lambda page: page.url).items():
        for previous, current in pairwise(pages):
            old = get_link_metadata(previous)
            new = get_link_metadata(current)
            for link in old.keys() | new.keys():
                if link not in old or link not in new:
                    yield current.index_id, link, portal, (
                        "added" if link in new else "removed"
                    )
                elif old[link] != new[link]:
                    is_moved = old[link][:2] != new[link][:2]
                    yield current.index_id, link, portal, (
                        "moved" if is_moved else "renamed"
                    )


def expected_orphaned_pages(data):
    listed_paths = {
        bronze_path(link)
        for page in get_latest_index_pages(data)
        for link in get_link_metadata(page)
    }
    last_seen = {
        bronze_path(link): page.fetched_at
        for page in visits(data)
        for link in get_link_metadata(page)
    }
    orphaned = [
        page for page in get_bronze_pages(data) if page.blob_path not in listed_paths
    ]
    return [
        (page.blob_path, page.updated_at, last_seen.get(page.blob_path))
        for page in orphaned
    ]


def expected_discovered_links(data):
    stored_paths = {blob.blob_path for blob in data.bronze_blobs}
    occurrences = [
        (link, page.fetched_at)
        for page in visits(data)
        for link in get_link_metadata(page)
    ]
    for link, history in group_by(
        occurrences, lambda occurrence: occurrence[0]
    ).items():
        yield link, history[0][1], history[-1][1], len(history), bronze_path(
            link
        ) in stored_paths


def get_latest_ledger_entries(data):
    for name, entries in group_by(
        data.control_ledger, lambda entry: entry.file_name
    ).items():
        latest_ts = max(
            (entry.processed_at for entry in entries if entry.processed_at),
            default=None,
        )
        labels = [
            entry.classification for entry in entries if entry.processed_at == latest_ts
        ]
        if name is not None:
            yield name, min(labels, key=nulls_last), latest_ts, len(entries)


def expected_catalog(data):
    tables = (data.bronze_blobs, data.silver_blobs, data.warehouse_rows)
    bronze, silver, warehouse = ({row.blob_path for row in table} for table in tables)
    labels = {name: label for name, label, *_ in get_latest_ledger_entries(data)}
    for page in get_latest_index_pages(data):
        for link, metadata in get_link_metadata(page).items():
            name = f"{slug(link)}.txt"
            path = f"silver/{name}"
            flags = bronze_path(link) in bronze, path in silver, path in warehouse
            yield page.url, link, *metadata, *flags, labels.get(name)


def expected_catalog_coverage(data):
    rows = list(expected_catalog(data))
    groups = {("all", None, None): rows}
    groups |= group_by(rows, lambda row: ("main", row[2], None))
    groups |= group_by(rows, lambda row: ("sub", row[2], row[3]))
    for key, group_rows in groups.items():
        layer_counts = (sum(row[index] for row in group_rows) for index in (5, 6, 7))
        yield *key, len(group_rows), *layer_counts, sum(
            row[8] == "legislacao" for row in group_rows
        )
