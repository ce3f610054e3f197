"""Leaf blocks of an HTML page: stretches of text between block-level tags, with the tags around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements whose end tag may be missing: each is closed by the start of one of these.
CLOSED_BY = {
    "p": BLOCKS - {"body", "html", "head", "caption", "td", "th", "tr"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
#: Elements whose text is left out, up to their end tag; their content is parsed like any other.
UNREAD = frozenset({"button", "select", "svg", "template"})
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>",
    re.S | re.I,
)
COMMENT = re.compile(r"<!--.*", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A block's text, how many of its characters are links, and its ancestors as (tag, class and id names)."""

    text: str
    linked: int
    ancestors: tuple[tuple[str, str], ...]


class Opened(NamedTuple):
    """An open element of UNREAD, and how everything stood before it."""

    tag: str
    ancestors: tuple[tuple[str, str], ...]
    blocks: int
    parts: list[str]
    size: int
    linked: int
    in_link: bool
    inside: set[str] | None


def page_blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks in page order; references are decoded and white space is one space.

    The end tag of an element of UNREAD takes back all that was read since its
    start.  Where that end tag is missing, only the text up to the next
    block-level tag, or the end of an element around it, is left out.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, in_link, done = 0, False, 0
    opened: list[Opened] = []
    # Tags seen in an element of UNREAD while its text is left out, None while text is read.
    inside: set[str] | None = None

    def close() -> None:
        nonlocal linked, parts
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, linked, tuple(stack)))
            parts = []
        linked = 0

    # After the last ">" no tag is complete; only a comment can still begin.
    last = html.rfind(">")
    while m := TOKEN.search(html, done) if done <= last else COMMENT.search(html, done):
        if m.start() > done and inside is None:
            parts.append(html[done : m.start()])
            linked += in_link * (m.start() - done)
        done = m.end()
        if m.re is COMMENT:
            continue
        if m[1] and any(o.tag == "svg" for o in opened):
            # Only in drawings can such a tag, as <style/>, be an element without content.
            start_end = html.index(">", m.start())
            if html[start_end - 1] == "/":
                done = start_end + 1
        end, tag, rest = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag in UNREAD:
            if not end and not rest.endswith("/"):
                if tag in ("button", "select") and any(o.tag == tag for o in opened):
                    # These can't be nested: the one before lacks its end tag.
                    opened = [o for o in opened if o.tag != tag]
                    inside = None
                opened.append(Opened(tag, tuple(stack), len(blocks), parts, len(parts), linked, in_link, inside))
                inside = set()
            elif end and any(o.tag == tag for o in opened):
                while (o := opened.pop()).tag != tag:
                    pass
                stack[:], parts, linked, in_link, inside = o.ancestors, o.parts, o.linked, o.in_link, o.inside
                del blocks[o.blocks :], parts[o.size :]
            continue
        if inside is not None:
            if tag in BLOCKS or (end and tag not in inside):
                inside = None
            else:
                inside.add(tag)
        if tag == "a":
            in_link = not end
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            if tag == "hr":
                continue
            if not end:
                around = len(opened[-1].ancestors) if opened else 0
                while len(stack) > around and tag in CLOSED_BY.get(stack[-1][0], ()):
                    stack.pop()
                names = " ".join("".join(x) for x in NAMES.findall(rest)) if "=" in rest else ""
                stack.append((tag, names.lower()))
            elif any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                while opened and len(opened[-1].ancestors) > len(stack):
                    opened.pop()
    if inside is None:
        parts.append(html[done:])
    close()
    return blocks
