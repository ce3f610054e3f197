"""Labelled training pages: varied layouts, filled with paragraphs taken from real pages.

Each page is a list of parts with a label: the article's own blocks, or one of
the things around and inside an article that aren't part of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

ARTICLES = (
    "article", "main", "section", 'div class="content"', 'div class="post-body"', 'div id="story"', 'div class="entry-content"',
    'div class="article-text"', 'div id="main-content"', 'td class="text"', 'div class="page"', "div",
)
#: Things that aren't the article: how a container is marked, and whether it holds links, short labels or prose.
AROUND = (
    ("nav", "links"), ('div class="menu"', "links"), ('ul class="navigation"', "links"), ('div id="navbar"', "links"),
    ('div class="breadcrumbs"', "links"), ("header", "labels"), ('div class="site-header"', "labels"), ('div id="masthead"', "labels"),
    ("footer", "prose"), ('div class="footer"', "prose"), ('div id="page-footer"', "links"), ('div class="copyright"', "labels"),
    ("aside", "prose"), ('div class="sidebar"', "prose"), ('div id="sidebar-right"', "links"), ('div class="widget"', "labels"),
    ('div class="ad"', "prose"), ('div class="ads"', "prose"), ('div class="advert"', "prose"), ('div class="advertisement"', "prose"),
    ('div class="banner"', "labels"), ('div class="sponsored"', "prose"), ('div class="promo"', "prose"),
    ('div class="cookie-notice"', "prose"), ('div id="cookies"', "prose"), ('div class="consent"', "prose"), ('div class="notice"', "prose"),
    ('div role="alert"', "prose"), ('div class="alert"', "prose"), ("form", "labels"), ('form class="search"', "labels"),
    ('div class="newsletter"', "labels"), ('div class="subscribe"', "labels"), ('div class="popup"', "prose"), ('div class="modal"', "prose"),
    ('div class="comments"', "prose"), ('section id="comments"', "prose"), ('div class="comment"', "prose"), ('ol class="comment-list"', "prose"),
    ('section class="responses"', "prose"), ('div id="disqus_thread"', "prose"), ('div class="reader-comments"', "prose"),
    ('div class="discussion"', "prose"), ('div id="feedback"', "prose"), ('div class="replies"', "prose"), ('ul class="thread"', "prose"),
    ('div class="opinions"', "prose"), ('div class="reviews"', "prose"), ('div id="guestbook"', "prose"), ('div class="user-posts"', "prose"),
    ('div class="gdpr"', "prose"), ('div class="legal"', "prose"), ('p class="disclaimer"', "prose"), ('div class="privacy"', "prose"),
    ('div class="terms"', "prose"), ('div class="warning"', "prose"), ('div class="overlay"', "prose"), ('div class="toolbar"', "labels"),
    ('div class="pagination"', "links"), ('div class="topbar"', "links"), ('div class="signup"', "labels"), ('div class="donate"', "prose"),
    ('div class="related"', "links"), ('div class="share"', "links"), ('div class="social"', "links"), ('div class="tags"', "links"),
)


def _filled(kind: str, texts: Sequence[str], pick: Random) -> str:
    if kind == "links":
        words = " ".join(pick.choices(texts, k=2)).split()
        return "<ul>" + "".join(f'<li><a href="/{k}">{escape(w)}</a></li>' for k, w in enumerate(words[: pick.randint(2, 7)])) + "</ul>"
    if kind == "labels":
        return "".join(f"<{t}>{escape(' '.join(pick.choice(texts).split()[: pick.randint(1, 4)]))}</{t}>" for t in pick.choices(("p", "div", "label", "h2"), k=2))
    texts = [escape(x) for x in pick.choices(texts, k=pick.randint(1, 3))]
    return texts[0] if len(texts) == 1 else "".join(f"<p>{x}</p>" for x in texts)


def sample_page(texts: Sequence[str], pick: Random) -> list[tuple[str, bool]]:
    """One page as (html, is article) parts, in order; each part is one or more whole blocks."""

    def other(k: int) -> list[tuple[str, bool]]:
        chosen = pick.sample(AROUND, k)
        return [(f"<{mark}>{_filled(kind, texts, pick)}</{mark.split()[0]}>", False) for mark, kind in chosen]

    mark = pick.choice(ARTICLES)
    own = [(f"<h1>{escape(' '.join(pick.choice(texts).split()[:8]))}</h1>", True)] if pick.random() < 0.8 else []
    for text in pick.choices(texts, k=pick.randint(1, 12)):
        tag = pick.choices(("p", "h2", "li", "blockquote", "div", "td"), weights=(20, 2, 2, 1, 1, 1))[0]
        own.append((f"<{tag}>{escape(text)}</{tag}>", True))
    for part in other(pick.randint(0, 2)):
        own.insert(pick.randint(1, len(own)), part)
    return [*other(pick.randint(1, 4)), (f"<{mark}>", True), *own, (f"</{mark.split()[0]}>", True), *other(pick.randint(1, 4))]
