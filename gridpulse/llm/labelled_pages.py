"""Labelled web pages to train the content model on.

The pages are made by rule from the ways in which sites mark up their parts:
which elements they use, and what they call them. ``data-main`` tells whether an
element belongs to the main text. The words are meaningless; the model never
looks at them. Names are left out on some pages, so that the model also learns
from the structure alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

#: Names by which sites call the element around an article.
ARTICLE = "article post entry-content article-body post-content content story main-content body-text text article__body blog-post".split()
#: Elements and names of what surrounds an article, by the kind of text inside.
LINKS = {
    "nav": "nav menu navbar main-menu breadcrumb topnav navigation",
    "ul": "menu nav links tags pagination pager social",
    "div": "menu navigation breadcrumbs sidebar related share social-links toolbar tags pagination widget more-stories recommended",
    "aside": "sidebar related widget rail secondary",
    "section": "related recommended more-stories",
}
SENTENCES = {
    "div": "ad ads advert advertisement banner sponsored promo cookie-notice cookie-banner notice alert consent popup modal newsletter "
    "subscribe sidebar widget author-bio disclaimer footer header site-header top-bar paywall",
    "aside": "ad promo sidebar note about",
    "header": "site-header masthead top banner page-header",
    "footer": "footer site-footer bottom copyright legal colophon",
    "form": "search login newsletter subscribe contact comment-form",
    "section": "newsletter promo cookie-notice",
}
COMMENTS = "comments comment-list discussion replies responses disqus reader-comments commentlist".split()


def labelled_pages(n: int = 400, seed: int = 0) -> Iterator[str]:
    """Pages with labels, the same for the same seed."""
    for i in range(n):
        yield _page(Random(seed * 1_000_003 + i))


def _words(r: Random, least: int, most: int) -> str:
    words = ["".join(r.choice("abcdefghilmnoprstuv") for _ in range(r.randint(2, 9))) for _ in range(r.randint(least, most))]
    return " ".join(words).capitalize() + r.choice(["", ".", ".", "."])


def _page(r: Random) -> str:
    named = r.random() < 0.8

    def element(tag: str, names: str | list[str], inside: str, main: int | None = None) -> str:
        names = names.split() if isinstance(names, str) else names
        name = f' {r.choice(["class", "class", "id"])}="{r.choice(names)}"' if named and names and r.random() < 0.85 else ""
        label = "" if main is None else f' data-main="{main}"'
        return f"<{tag}{name}{label}>{inside}</{tag}>"

    def links() -> str:
        tag = r.choice(list(LINKS))
        items = [f'<a href="#">{_words(r, 1, 6)}</a>' for _ in range(r.randint(2, 12))]
        listed = "".join(f"<li>{x}</li>" for x in items)
        inside = listed if tag == "ul" else r.choice([f"<ul>{listed}</ul>", " | ".join(items), "".join(f"<p>{x}</p>" for x in items)])
        return element(tag, LINKS[tag], inside, 0)

    def sentences() -> str:
        tag = r.choice(list(SENTENCES))
        text = _words(r, 2, 40)
        inside = r.choice([text, f"<p>{text}</p>", f"<h3>{_words(r, 1, 4)}</h3><p>{text}</p>", f"<span>&copy; {text}</span>"])
        return element(tag, SENTENCES[tag], inside + ("<input><button>Send</button>" if tag == "form" else ""), 0)

    def comments() -> str:
        each = [f'{r.choice(["<b>Ann</b> ", ""])}<p>{_words(r, 2, 60)}</p>' for _ in range(r.randint(1, 8))]
        if r.random() < 0.5:
            return element(r.choice(["ol", "ul"]), COMMENTS, "".join(element("li", "comment reply", x) for x in each), 0)
        title = r.choice(["", "<h2>Comments</h2>", "<h3>2 replies</h3>"])
        inside = title + "".join(element(r.choice(["div", "article"]), "comment comment-body reply", x) for x in each)
        # Without a name, nothing but its place tells a comment from an article.
        return f'<section class="{r.choice(COMMENTS)}" data-main="0">{inside}</section>'

    def paragraph() -> str:
        text, level = _words(r, 1, r.choice([2, 12, 60, 200])), r.randint(2, 4)
        if r.random() < 0.2:
            text = f'{text} <a href="#">{_words(r, 1, 4)}</a> {_words(r, 1, 20)}'
        kinds: list[Callable[[], str]] = [
            lambda: f"<p>{text}</p>",
            lambda: f"<p>{text}</p>",
            lambda: f"<p>{text}",
            lambda: f"<p><b>{text}<br>",
            lambda: f"<h{level}>{_words(r, 1, 8)}</h{level}>",
            lambda: f"<blockquote><p>{text}</p></blockquote>",
            lambda: "<ul>" + "".join(f"<li>{_words(r, 1, 15)}</li>" for _ in range(r.randint(2, 6))) + "</ul>",
            lambda: f"<pre>{text}</pre>",
            lambda: f"<table><tr><td>{_words(r, 1, 5)}</td><td>{_words(r, 1, 5)}</td></tr></table>",
            lambda: f"<div>{text}</div>",
        ]
        return r.choice(kinds[:4] if r.random() < 0.7 else kinds)()

    around: list[Callable[[], str]] = [links, links, sentences]
    body = [paragraph() for _ in range(r.randint(1, 14))]
    if r.random() < 0.35:
        body.insert(r.randrange(len(body) + 1), r.choice(around)())
    title = f"<h1>{_words(r, 2, 12)}</h1>" if r.random() < 0.8 else ""
    tag = r.choice(["article", "article", "article", "main", "div", "section", "td"])
    names = ARTICLE if tag in ("div", "section", "td") or r.random() < 0.3 else []
    bare = r.random() < 0.2
    article = title + "".join(body) if bare else element(tag, names, title + "".join(body), 1)
    if bare and r.random() < 0.5:
        return article if r.random() < 0.6 else _words(r, 1, 80)
    if tag == "td" and not bare:
        article = f"<table><tr>{element('td', 'left menu sidebar', links(), 0)}{article}</tr></table>"
    after = [r.choice(around)() for _ in range(r.randint(0, 3))]
    if r.random() < 0.4:
        after.insert(0, comments())
    parts = "".join([*(r.choice(around)() for _ in range(r.randint(0, 4))), article, *after])
    for _ in range(0 if bare else r.randint(0, 2)):
        parts = element("div", "container wrapper page row col layout site inner", parts)
    return f'<html><head><title>x</title></head><body data-main="{int(bare)}">{parts}</body></html>'
