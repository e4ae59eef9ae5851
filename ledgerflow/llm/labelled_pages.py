"""Labelled pages that the main-text model is trained on.

The pages are put together from common layouts with made-up words.  Elements
carry ``data-label``: 1 where the article's text begins, 0 where something else
does (menus, notices, adverts, comments ...); everything inside inherits it.
"""

from __future__ import annotations

import random

PAGES = 600
SEED = 42

#: Words that sites write into class, id and role of elements that hold no article text.
OTHER_NAMES = {
    "nav": ("menu", "nav", "navbar", "navigation", "breadcrumbs", "toc", "pagination"),
    "header": ("header", "masthead", "topbar", "banner", "site-header"),
    "footer": ("footer", "site-footer", "copyright", "colophon"),
    "aside": ("sidebar", "related", "widget", "recommended", "popular", "aside"),
    "notice": ("cookie-notice", "cookie", "consent", "notice", "alert", "popup", "modal", "gdpr", "disclaimer"),
    "ad": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"),
    "form": ("newsletter", "subscribe", "signup", "login", "search", "contact-form"),
    "comments": ("comments", "comment-list", "reader-comments", "replies", "discussion", "responses"),
    "share": ("share", "social", "share-buttons", "tags", "follow"),
}
#: Names that a section of an article can have as well as something beside it.
TOPIC_NAMES = ("discussion", "responses", "related-work", "search-results", "popular-culture", "social-history")
#: Words that only tell where an element stands or what shape it has.
LAYOUT_WORDS = frozenset("area bar block bottom box button buttons container footer group header inner item items left list main "
                         "outer page panel right section site slot top unit wrap wrapper".split())
ARTICLE_NAMES = ("article", "content", "main", "post", "entry-content", "story", "article-body", "text", "post-content")


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _sentences(rng: random.Random, low: int, high: int) -> str:
    return " ".join(_words(rng, 3, 18).capitalize() + "." for _ in range(rng.randint(low, high)))


def _links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
    return f"<ul>{items}</ul>"


def _other(rng: random.Random, kind: str) -> str:
    name = rng.choice(OTHER_NAMES[kind])
    own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind, "section")
    tag = rng.choice((own, own, "div", "section"))
    named = rng.random() < 0.8 or tag in ("div", "section")
    mark = f' {rng.choice(("class", "class", "id"))}="{name}"' if named else ""
    inner = {
        "nav": lambda: _links(rng),
        "header": lambda: f"<h1>{_words(rng, 1, 4)}</h1>" + rng.choice(("", _links(rng), f"<p>{_words(rng, 2, 6)}</p>")),
        "footer": lambda: rng.choice((f"&copy; {_sentences(rng, 1, 3)}", _links(rng), f"<p>{_sentences(rng, 1, 2)}</p>")),
        "aside": lambda: f"<h3>{_words(rng, 1, 3)}</h3>" + rng.choice((_links(rng), f"<p>{_sentences(rng, 1, 4)}</p>")),
        "notice": lambda: rng.choice((_sentences(rng, 1, 3), f"<p>{_sentences(rng, 1, 3)}</p><button>{_words(rng, 1, 2)}</button>")),
        "ad": lambda: rng.choice((_sentences(rng, 1, 3), f"<p>{_sentences(rng, 1, 2)}</p>", f'<a href="/b">{_words(rng, 2, 7)}</a>')),
        "form": lambda: f"<label>{_words(rng, 1, 3)}</label><input><p>{_words(rng, 2, 8)}</p><button>{_words(rng, 1, 2)}</button>",
        "comments": lambda: f"<h2>{_words(rng, 1, 2)}</h2>" + "".join(
            f"<{t}><p>{_sentences(rng, 1, 6)}</p></{t}>" for t in rng.choices(("div", "li", "article"), k=rng.randint(1, 6))),
        "share": lambda: rng.choice((_links(rng), f'<a href="/s">{_words(rng, 1, 2)}</a>')),
    }[kind]()
    return f'<{tag}{mark} data-label="0">{inner}</{tag}>'


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 1, 2, 3, 5, 9))):
        parts.append(rng.choices((
            lambda: f"<p>{_sentences(rng, 1, 8)}</p>", lambda: f"<p>{_words(rng, 1, 4)}</p>",
            lambda: f"<h2>{_words(rng, 1, 6)}</h2>", lambda: f"<ul><li>{_sentences(rng, 1, 1)}</li><li>{_words(rng, 1, 6)}</li></ul>",
            lambda: f"<blockquote><p>{_sentences(rng, 1, 3)}</p></blockquote>", lambda: f"<pre>{_words(rng, 3, 20)}</pre>",
            lambda: f"<table><tr><td>{_words(rng, 1, 3)}</td><td>{_words(rng, 1, 3)}</td></tr></table>",
            lambda: f'<section class="{rng.choice(TOPIC_NAMES)}"><h2>{_words(rng, 1, 4)}</h2>' + "".join(
                f"<p>{_sentences(rng, 1, 6)}</p>" for _ in range(rng.randint(1, 4))) + "</section>",
            lambda: f"<div>{_sentences(rng, 1, 5)}</div>", lambda: f"<figure><figcaption>{_words(rng, 2, 9)}</figcaption></figure>",
            lambda: f'<p>{_sentences(rng, 1, 2)} <a href="/y">{_words(rng, 1, 4)}</a></p>'),
            (12, 2, 2, 1, 1, 1, 1, 1, 2, 1, 2))[0]())
    for kind in ("ad", "share", "comments", "notice", "aside", "form"):
        if rng.random() < 0.12:
            parts.insert(rng.randint(1, len(parts)) if kind != "comments" else len(parts), _other(rng, kind))
    inner = "".join(parts)
    tag = rng.choice(("article", "article", "main", "div", "section"))
    if tag in ("div", "section") or rng.random() < 0.4:
        return f'<{tag} class="{rng.choice(ARTICLE_NAMES)}" data-label="1">{inner}</{tag}>'
    return f'<{tag} data-label="1">{inner}</{tag}>'


def labelled_pages(pages: int = PAGES, seed: int = SEED) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(pages):
        before = [_other(rng, k) for k in ("header", "nav", "notice", "ad", "aside", "form") if rng.random() < 0.45]
        after = [_other(rng, k) for k in ("aside", "comments", "share", "form", "ad", "footer", "notice") if rng.random() < 0.4]
        if rng.random() < 0.06:  # a bare page: the body is the article
            out.append(f'<html><body data-label="1">{_article(rng)}</body></html>')
            continue
        body = "".join([*before, _article(rng), *after])
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(("page", "wrapper", "container", "row", "layout"))}">{body}</div>'
        out.append(f"<html><head><title>t</title></head><body>{body}</body></html>")
    return out
