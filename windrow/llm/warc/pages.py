"""Extract the text, title and links of a web page in one linear pass, tolerating malformed HTML."""

import codecs
import html
import re
from dataclasses import dataclass, field

# Block elements start a new line of text; the content of hidden elements is not rendered.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary
    table td th tr ul""".split()
)
HIDDEN_ELEMENTS = ("script", "style", "template", "title")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(HIDDEN_ELEMENTS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_LINK_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# A page must declare its character set within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


@dataclass
class Page:
    """A page's visible text (one block per line), title and outgoing links."""

    text: str = ""
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)


def decode(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset or the in-page charset, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET_PATTERN.findall(
        content_type.encode() + b"\n" + content[:_CHARSET_SNIFF_BYTES]
    )
    for charset in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        try:
            return content.decode(charset, "replace")
        except (LookupError, ValueError):
            continue
    return content.decode("utf-8", "replace")


def parse_html(markup: str) -> Page:
    """Parse HTML into a page. Links are returned unresolved, with their element and attribute."""
    page, blocks = Page(), [[]]
    parts = iter([*_MARKUP_PATTERN.split(markup), None, None, None, None])
    for text, hidden_tag, hidden_content, tag, attributes in zip(
        *[parts] * 5, strict=True
    ):
        blocks[-1].append(text)
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in BLOCK_ELEMENTS:
                blocks.append([])
            for name, *values in (
                _LINK_ATTRIBUTE_PATTERN.findall(attributes) if attributes else ()
            ):
                url = html.unescape("".join(values)).strip()
                page.links.append(
                    {"path": f"{tag.upper()}@/{name.lower()}", "url": url}
                )
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _normalize_text(hidden_content)
    page.text = "\n".join(
        filter(None, map(_normalize_text, filter(None, map("".join, blocks))))
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
