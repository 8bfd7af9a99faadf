"""Made-up labelled web pages from which the main-text extractor learns.

Each page is put together from common layouts: an article in one of many containers,
and menus, notices, adverts, forms, sidebars, comments and footers around and inside it.
The words are invented. ``MAIN`` begins each block of text that belongs to the article.
"""

from __future__ import annotations

from random import Random

MAIN = "\ue000"

CONTAINERS = [
    "<article>", "<main>", "<main><article>", "<article class='post'>", "<div class='content'>", "<div id='main-content'>",
    "<div class='entry-content'>", "<div class='article-body'>", "<section class='story'>", "<div class='post-text'>",
    "<div itemprop='articleBody'>", "<div role='main'>", "<div>", "<section>", "<div class='page'><div class='text'>",
]
MENUS = ["<nav>", "<div class='menu'>", "<ul class='navigation'>", "<div id='navbar'>", "<div class='breadcrumbs'>", "<header><nav>", "<div role='navigation'>"]
FRAMES = ["<header>", "<div class='header'>", "<div id='masthead'>", "<footer>", "<div class='footer'>", "<div id='copyright'>", "<div role='contentinfo'>"]
ASIDES = [
    "<aside>", "<div class='sidebar'>", "<div class='widget'>", "<div class='related'>", "<div class='ad'>", "<div class='ads banner'>",
    "<div class='advert'>", "<div class='advertisement'>", "<div class='sponsored'>", "<div class='promo'>", "<div class='notice'>",
    "<div class='cookie-notice'>", "<div id='cookie-consent'>", "<div class='alert'>", "<div class='popup modal'>", "<div class='share social'>",
    "<div class='newsletter'>", "<div class='subscribe'>", "<div class='recommended'>", "<div class='tags'>", "<div role='complementary'>",
]
COMMENTS = [
    "<div class='comments'>", "<section id='comments'>", "<div class='comment'>", "<ol class='comment-list'>", "<div class='replies'>", "<div class='discussion'>",
    "<div id='disqus_thread'>", "<div class='comments-area'>", "<div id='respond'>", "<div class='thread'>", "<ul class='reviews'>",
]
FORMS = ["<form>", "<form class='search'>", "<div class='login'><form>"]
HIDDEN = ["<title>", "<noscript>", "<div hidden>"]
PARTS = ["p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"]


def _words(rng: Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 9))) for _ in range(n))


def _sentences(rng: Random, most: int = 90) -> str:
    return _words(rng, rng.randint(1, most)).capitalize() + rng.choice([".", ".", ".", "!", "?", ""])


def _inside(opening: str, inner: str) -> str:
    names = [tag.split()[0].strip("<>") for tag in opening.replace("><", ">|<").split("|")]
    return opening + inner + "".join(f"</{name}>" for name in reversed(names))


def _links(rng: Random) -> str:
    return "<ul>" + "".join(f"<li><a href='#'>{_words(rng, rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>"


def _list(rng: Random) -> str:
    """A list of an article; some of its items are links or begin with one."""
    items = []
    for _ in range(rng.randint(2, 6)):
        link = f"<a href='#'>{MAIN}{_words(rng, rng.randint(1, 5))}</a>"
        plain = _sentences(rng, 15)
        items.append(rng.choice([link, f"{link} {plain}", MAIN + plain, MAIN + plain]))
    return _inside(rng.choice(["<ul>", "<ol>"]), "".join(f"<li>{item}</li>" for item in items))


def _fields(rng: Random) -> str:
    """What a form holds."""
    options = "".join(f"<option>{_words(rng, rng.randint(1, 3))}</option>" for _ in range(rng.randint(2, 6)))
    return rng.choice([
        f"<label>{_words(rng, 2)}</label><p>{_sentences(rng, 12)}</p><button>{_words(rng, 1)}</button>",
        f"<label>{_words(rng, 2)}</label><select>{options}</select><button>{_words(rng, 1)}</button>",
        f"<fieldset><legend>{_words(rng, 2)}</legend><select>{options}</select></fieldset>",
    ])


def _around(rng: Random) -> str:
    """One thing that is not part of an article."""
    kind = rng.randrange(5)
    if kind == 0:
        return _inside(rng.choice(MENUS), _links(rng))
    if kind == 1:
        return _inside(rng.choice(FRAMES), rng.choice(["&copy; ", ""]) + rng.choice([_links(rng), _sentences(rng, 20), f"<p>{_sentences(rng, 30)}</p>"]))
    if kind == 2:
        return _inside(rng.choice(FORMS), _fields(rng))
    if kind == 3:
        return _inside(rng.choice(COMMENTS), "".join(f"<div><b>{_words(rng, 1)}</b><p>{_sentences(rng, 60)}</p></div>" for _ in range(rng.randint(1, 4))))
    return _inside(rng.choice(ASIDES), rng.choice([_links(rng), _sentences(rng, 40), f"<h3>{_words(rng, 3)}</h3><p>{_sentences(rng, 60)}</p>"]))


def labelled_pages(n: int = 500, seed: int = 7) -> list[str]:
    rng = Random(seed)
    pages = []
    for _ in range(n):
        blocks = [f"<h1>{MAIN}{_words(rng, rng.randint(2, 9))}</h1>"] * rng.randint(0, 1)
        short = rng.random() < 0.15
        for _ in range(1 if short else rng.randint(1, 10)):
            part = rng.choice(PARTS)
            blocks.append(f"<{part}>{MAIN}{_sentences(rng, 8 if short else 90)}</{part}>" if rng.random() < 0.9 else _list(rng))
            if rng.random() < 0.08:
                blocks.append(_around(rng))
        body = "".join(_around(rng) for _ in range(rng.randint(1, 4))) + _inside(rng.choice(CONTAINERS), "".join(blocks))
        head = _inside(rng.choice(HIDDEN[:2]), _words(rng, 5))
        pages.append(f"<html><head>{head}</head><body>{body}{''.join(_around(rng) for _ in range(rng.randint(1, 4)))}</body></html>")
    return pages
