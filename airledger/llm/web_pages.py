"""Extract the text, title and links from HTML in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from html import unescape
from itertools import compress
from typing import NamedTuple

# Every alternative can terminate at the end of input, so unclosed markup is never rescanned.
# Self-closing elements, as in SVG and XHTML, do not hide the content that follows them.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?=[stn])(script|style|title|template|noscript)(?=[\s/>])(?!(?:[^>]*[\s"'])?/>)[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)(?:>|((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_TARGET_PATTERN = re.compile(
    r"""(?<![\w-])(?:href|src)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""",
    re.IGNORECASE,
)

# Elements that do not introduce a line break.
_INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_INLINE_TAGS = _INLINE_ELEMENTS | {f"/{name}" for name in _INLINE_ELEMENTS}


class ParsedPage(NamedTuple):
    """Content extracted from a page. Each link is a (tag name, unresolved URL) pair."""

    text: str
    title: str | None = None
    links: tuple[tuple[str, str], ...] = ()


def parse_page(html: str) -> ParsedPage:
    """Parse HTML, breaking lines at block elements, collapsing whitespace and dropping scripts, styles and comments."""
    parts = _MARKUP_PATTERN.split(html)
    texts = parts[::5]
    hidden_tags = parts[1::5]
    contents = parts[2::5]
    tags = parts[3::5]
    attributes = parts[4::5]
    titles = [
        content
        for name, content in compress(zip(hidden_tags, contents), hidden_tags)
        if name.lower() == "title"
    ]
    links = [
        (tag.lstrip("/").lower(), unescape(url_match[url_match.lastindex]))
        for tag, raw_attrs in compress(zip(tags, attributes), attributes)
        if (url_match := _LINK_TARGET_PATTERN.search(raw_attrs))
    ]
    return ParsedPage(
        _extract_visible_text(texts, tags),
        _normalize_whitespace(titles[0]) if titles else None,
        tuple(links),
    )


def _extract_visible_text(texts: list[str], tags: list[str | None]) -> str:
    """Join ``texts`` into lines, breaking only at non-inline ``tags``. Newlines in the source become spaces."""
    fragments = [""] * (len(texts) + len(tags))
    fragments[::2] = [text and text.replace("\n", " ") for text in texts]
    fragments[1::2] = [
        "\n" if tag and tag.lower() not in _INLINE_TAGS else "" for tag in tags
    ]
    return "\n".join(
        [
            normalized
            for line in "".join(fragments).split("\n")
            if line and (normalized := _normalize_whitespace(line))
        ]
    )


def _normalize_whitespace(text: str) -> str:
    text = unescape(text).strip()
    # Fast path: space is the only printable whitespace, so printable text without double spaces needs no split.
    return text if "  " not in text and text.isprintable() else " ".join(text.split())
