"""Extract text and links from potentially malformed HTML.

Spark's XML functions need well-formed input, so pages are parsed in Python, one Arrow batch at a
time. No DOM is built: text nodes are stored in a flat list, and each element is an index range.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from acervo.functions.columns import ColumnOrName

# HTML void elements have no content and no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ASCII_SPACE = " \t\n\r\f"
_MENU_FIELDS = ("main_cat", "sub_cat", "title", "link")

_ATTRIBUTES = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP = re.compile(
    rf"""<(?: !-- .*? (?:-->|\Z)
            | (script|style) (?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
            | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_REFERENCE = re.compile("&#([0-9]{8,})")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    raw_attributes: str
    parent: "_Element | None"
    start: int
    end: int
    first_anchor: "_Element | None" = None

    def attribute(self, attribute_name: str) -> str | None:
        for name, *value_groups in reversed(_ATTRIBUTE.findall(self.raw_attributes)):
            if name.lower() == attribute_name:
                return _unescape("".join(value_groups))
        return None

    def ancestor(self, levels: int) -> "_Element | None":
        return self if levels == 0 else self.parent and self.parent.ancestor(levels - 1)


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag name and, optionally, by exact id and class token."""

    tag: str
    id: str | None = None
    class_token: str | None = None

    def matches(self, element: _Element) -> bool:
        return (self.id is None or element.attribute("id") == self.id) and (
            self.class_token is None
            or self.class_token in (element.attribute("class") or "").split()
        )


# Portal selectors for the article, its nested rating box, and its menu entry.
ARTICLE = Selector("article", id="kb-article")
RATING_BOX = Selector("div", class_token="rating-box-form")
MENU_ITEM = Selector("li", class_token="Article")


class _ParsedPage:
    """A page stored as a flat list of text nodes, with elements as index ranges into that list.

    Start tags never implicitly close an element. An end tag closes all open elements up to the
    nearest matching start tag and is ignored if unmatched. Comments, scripts and styles are skipped.
    """

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self.pieces = parts[::4]
        self._by_tag: dict[str, list[_Element]] = defaultdict(list)
        open_counts = defaultdict(int)
        page_end = len(self.pieces)
        current = _Element("", "", None, 0, page_end)
        for index, (name, attributes) in enumerate(
            zip(parts[2::4], parts[3::4]), start=1
        ):
            if name is None:
                continue
            tag = name.lower()
            if tag[0] == "/":
                tag, closed_tag = tag[1:], None
                while closed_tag != tag and open_counts[tag]:
                    closed_tag, current.end, current = (
                        current.tag,
                        index,
                        current.parent,
                    )
                    open_counts[closed_tag] -= 1
                continue
            element = _Element(tag, attributes, current, index, page_end)
            self._by_tag[tag].append(element)
            ancestor = current if tag == "a" else None
            while ancestor and not ancestor.first_anchor:
                ancestor.first_anchor, ancestor = element, ancestor.parent
            if (
                tag in _VOID_TAGS
                or attributes[-1:] == "/"
                and _is_self_closing(attributes)
            ):
                element.end = index
            else:
                current = element
                open_counts[tag] += 1
        self._laid_out = self._places_in(self._by_tag["pre"] + self._by_tag["textarea"])

    def select(self, selector: Selector) -> list[_Element]:
        """Return the matching elements in document order."""
        return list(filter(selector.matches, self._by_tag[selector.tag]))

    def text(self, element: _Element, exclude: list[_Element] | None = None) -> str:
        """Return the element's decoded text, skipping the elements in `exclude`.

        Whitespace-only nodes collapse to one character, except inside `pre` and `textarea`.
        """
        excluded_indices = self._places_in(exclude) if exclude else ()
        texts = []
        for index, node in enumerate(
            self.pieces[element.start : element.end], element.start
        ):
            if node and index not in excluded_indices and (node := _unescape(node)):
                if not node.strip(_ASCII_SPACE) and index not in self._laid_out:
                    node = "\n" if "\n" in node else " "
                texts.append(node)
        return "".join(texts)

    @staticmethod
    def _places_in(elements: list[_Element]) -> set[int]:
        indices = set()
        for element in elements:
            if element.start not in indices:
                indices.update(range(element.start, element.end))
        return indices


def article_text(
    html: ColumnOrName, container: Selector = ARTICLE, exclude: Selector = RATING_BOX
) -> Column:
    """Extract the first `container`'s text, skipping `exclude` elements; empty if not found."""

    def extract(page: _ParsedPage) -> str:
        for article in page.select(container):
            return page.text(
                article,
                [elem for elem in page.select(exclude) if elem.start > article.start],
            )
        return ""

    return _extract_from_html(html, extract, pa.string())


def extract_menu_items(html: ColumnOrName, selector: Selector = MENU_ITEM) -> Column:
    """Extract the category, subcategory, title and link of each menu item, in document order.

    Menus are nested lists: an item's second ancestor is its subcategory and its fourth is its
    category, each named by its first anchor. Missing fields are null.
    """

    def extract(page: _ParsedPage) -> list[tuple]:
        def get_heading(section: _Element | None) -> str | None:
            return section and section.first_anchor and page.text(section.first_anchor)

        return [
            (
                get_heading(entry.ancestor(4)),
                get_heading(entry.ancestor(2)),
                page.text(entry),
                entry.first_anchor and entry.first_anchor.attribute("href"),
            )
            for entry in page.select(selector)
        ]

    entry_type = pa.struct([(name, pa.string()) for name in _MENU_FIELDS])
    return _extract_from_html(html, extract, pa.list_(entry_type))


def extract_absolute_links(html: ColumnOrName) -> Column:
    """Extract the distinct HTTP and HTTPS URLs from the page's anchors."""

    def extract(page: _ParsedPage) -> list[str]:
        hrefs = {
            anchor.attribute("href") or "" for anchor in page.select(Selector("a"))
        }
        return sorted(
            href for href in hrefs if href.startswith(("http://", "https://"))
        )

    return _extract_from_html(html, extract, pa.list_(pa.string()))


def _unescape(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become U+FFFD."""
    if "&#" in text:
        # Truncate to avoid Python's integer parsing limit; eight digits are still out of range.
        text = _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    return unescape(text)


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted attribute value."""
    return _ATTRIBUTE.sub(" ", attributes).endswith("/")


def _extract_from_html(
    html: ColumnOrName,
    extract: Callable[[_ParsedPage], object],
    result_type: pa.DataType,
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def read_html(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(_ParsedPage(page.as_py() or "")) for page in pages], result_type
        )

    return read_html(html)
