"""Extract the title, text and links from HTML in linear time, even for malformed pages."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()

# An unclosed comment, script, tag or quote runs to the end of the page, as it does in a browser.
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    rf"|</?([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<[!?][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_LINK_URL_PATTERN = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S++))""", re.IGNORECASE
)
_BLOCK_SEPARATORS = dict.fromkeys(_BLOCK_ELEMENTS, "\n")


class Page(NamedTuple):
    title: str | None
    text: str
    # (tag name, URL) for each link. URLs are not resolved or normalised.
    links: list[tuple[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML into its title, visible text and links.

    The text has one line per block element, with entities decoded and whitespace collapsed.
    """
    parts = _MARKUP_PATTERN.split(html.replace("\n", " "))
    title, text_chunks, links = None, [parts[0]], []
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = (tag or "").lower()
        text_chunks += _BLOCK_SEPARATORS.get(tag, ""), text
        if tag == "title" and title is None:
            title = " ".join(_unescape_entities(text).split())
        elif attributes and (url_match := _LINK_URL_PATTERN.search(attributes)):
            links.append((tag, _unescape_entities(url_match[url_match.lastindex])))
    lines = (
        " ".join(line.split())
        for line in _unescape_entities("".join(text_chunks)).split("\n")
    )
    return Page(title, "\n".join(filter(None, lines)), links)


def _unescape_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        return text
