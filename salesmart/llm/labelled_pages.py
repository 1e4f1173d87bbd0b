"""Labelled pages from which the main-text model learns.

The pages are built from a list of layouts: which elements hold the article, and
which surround or interrupt it.  ``data-main`` marks where content begins (1) and
ends (0); elements inside inherit it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

LABEL = "data-main"

#: Elements that hold an article.
ARTICLES = (
    "<article>", "<article class='post'>", "<main>", "<div class='content'>",
    "<div id='main-content'>", "<div class='article-body'>", "<section class='story'>",
    "<div class='entry-content'>", "<div class='post'>", "<article class='article'>",
)
#: Elements without a name around an article; with "", it stands directly in the body.
PLAIN = ("", "<div>", "<div><div>")
#: Elements around or inside an article that are not part of it.
OTHERS = (
    "<nav>", "<nav class='breadcrumb'>", "<header>", "<header class='site-header'>", "<footer>",
    "<footer class='site-footer'>", "<aside>", "<aside class='sidebar'>", "<form>",
    "<form class='newsletter signup'>", "<div class='ad'>", "<div class='ads banner'>",
    "<div class='advert sponsored'>", "<div class='advertisement promo'>", "<div class='menu'>",
    "<div id='nav navigation'>", "<div id='sidebar'>", "<div class='cookie notice'>",
    "<div class='cookie-banner consent'>", "<div class='notice' role='alert'>",
    "<div class='header'>", "<div id='footer'>", "<div class='comments'>",
    "<section id='comments'>", "<section class='comments'>", "<div class='comment reply'>",
    "<ol class='comment-list'>", "<div class='related share social'>", "<ul class='menu'>",
    "<div class='popup modal subscribe'>", "<div class='copyright legal'>", "<dialog>",
    "<div class='disqus responses'>", "<div class='widget'>", "<div role='navigation'>",
)
_SENTENCE = "The committee met on Tuesday, heard both sides, and put off its decision. "


def _article(n: int) -> list[str]:
    """Blocks of content of many kinds and lengths."""
    texts = [_SENTENCE * (1 + (n + k) % 9) for k in range(5)]
    listed = "".join(f"<li>{_SENTENCE[: 20 + 9 * k]}</li>" for k in range(3))
    return [
        f"<h1>{_SENTENCE[: 20 + n % 40]}</h1>", f"<p>{texts[0]}</p>", "<p>Yes.</p>",
        f"<p>{texts[1]} <a href='/x'>A source</a></p>", f"<h2>{_SENTENCE[:25]}</h2>",
        f"<ul>{listed}</ul>", f"<blockquote><p>{texts[2]}</p></blockquote>",
        f"<div><p>{texts[3]}</p></div>", f"<table><tr><td>{texts[4][:30]}</td></tr></table>",
        f"<pre>{_SENTENCE[:30]}</pre>", f"<p>{_SENTENCE[:12]}</p>",
    ]


def _other(n: int) -> str:
    """What stands in elements that are not part of the article."""
    links = "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(2 + n % 5))
    return (
        f"<ul>{links}</ul>", f"{_SENTENCE * (1 + n % 3)}", f"<p>{_SENTENCE * (1 + n % 6)}</p>",
        "<h1>Example Press</h1>", f"<div><p>{_SENTENCE}</p><p>Reply</p></div>",
        "<label>Mail <input name='m'></label><button>Send</button>", f"<h3>More</h3><p>{_SENTENCE}</p>",
    )[n % 7]


def _marked(element: str, main: int, inside: str) -> str:
    tag = element.strip("<>").split()[0]
    return f"{element[:-1]} {LABEL}='{main}'>{inside}</{tag}>"


def labelled_pages() -> Iterator[str]:
    """Every article element with every other element before, inside or after it."""
    for n, article in enumerate(ARTICLES):
        for m, other in enumerate(OTHERS):
            blocks = _article(n + m)
            blocks = blocks[:1] + blocks[1 + (n + m) % 4 : 4 + (n * m) % 8]
            more = OTHERS[(n * 7 + m * 3 + 1) % len(OTHERS)]
            extra = _marked(other, 0, _other(n + m))
            place = (n + m) % 3
            if place == 1:
                # Up to seven interruptions, also of short articles.
                blocks = blocks[: 2 + m % 5]
                for k in range(1 + m % 7):
                    inner = OTHERS[(m + k * 11) % len(OTHERS)]
                    blocks.insert(1 + (m + k) % len(blocks), _marked(inner, 0, _other(n + m + k)))
            body = _marked(article, 1, "".join(blocks))
            after = _marked(more, 0, _other(n * m + 1))
            page = (extra if place == 0 else "") + body + (extra if place == 2 else "") + after
            yield f"<html><body>{page if n % 2 else f'<div>{page}</div>'}</body></html>"
    yield from _plain_pages()


def _plain_pages() -> Iterator[str]:
    """Articles of any length that no named element holds, with other elements beside them.

    All of the body is content there, but for the elements marked otherwise.
    """
    for n, (plain, size) in enumerate(product(PLAIN, (1, 1, 2, 3, 6))):
        for m, other in enumerate(OTHERS):
            blocks = _article(n + m)
            first = 1 + (n + m) % 4
            inside = "".join([blocks[0], *blocks[first : first + size]])
            before = _marked(other, 0, _other(n + m)) if m % 4 else ""
            more = OTHERS[(n * 7 + m * 3 + 1) % len(OTHERS)]
            after = _marked(more, 0, _other(n * m + 1)) if (n + m) % 5 else ""
            end = "</div>" * plain.count("<div>")
            yield f"<html><body {LABEL}='1'>{before}{plain}{inside}{end}{after}</body></html>"
