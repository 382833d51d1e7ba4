"""Labelled pages to train the page model on: made-up layouts whose parts are known.

Real pages differ in layout, in the names they give to their parts and in how
well they are marked up, so each page here draws all three at random. The text
is invented; only its form matters (lengths, links, punctuation).
"""

from __future__ import annotations

import random

from ledgerloom.llm.page_blocks import Block, page_blocks

# Element names and class names in common use for each part of a page.
PARTS = {
    "article": ("article main div section", "content article post entry main body story text page"),
    "menu": ("nav nav div ul", "nav menu navbar navigation breadcrumb topnav tabs"),
    "header": ("header div", "header masthead banner top branding logo"),
    "footer": ("footer footer div", "footer bottom copyright colophon legal"),
    "sidebar": ("aside aside div", "sidebar side widget related recommended trending rail"),
    "notice": ("div div section", "cookie notice consent gdpr alert popup modal newsletter"),
    "advert": ("div div aside", "ad ads advert sponsored promo banner advertisement"),
    "form": ("form form div", "form search login subscribe signup"),
    "comments": ("section div div ol", "comments comment replies disqus discussion respond"),
}


def _words(draw: random.Random, low: int, high: int) -> str:
    letters = "etaoinshrdlucmfwypvbgk"
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(draw.randint(low, high)))


def _sentences(draw: random.Random, most: int) -> str:
    n = draw.randint(1, most)
    return " ".join(_words(draw, 1, 25).capitalize() + draw.choice("....!?") for _ in range(n))


def _inside(draw: random.Random, part: str) -> str:
    link = lambda: f'<a href="/x">{_words(draw, 1, 4)}</a>'
    if part == "article":
        blocks = [f"<h1>{_words(draw, 1, 12)}</h1>"] * draw.randint(0, 1)
        for _ in range(draw.choice([1, 1, draw.randint(1, 9), draw.randint(1, 9)])):
            text = _sentences(draw, 6) if draw.random() < 0.8 else _words(draw, 1, 120)
            kind = draw.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [12, 1, 1, 1, 1, 1, 1])[0]
            blocks.append(f"<{kind}>{text.replace(' ', ' ' + link() + ' ', draw.randint(0, 1))}</{kind}>")
            if draw.random() < 0.15:
                blocks.append("<ul>" + "".join(f"<li>{_words(draw, 1, 6)}</li>" for _ in range(draw.randint(1, 6))) + "</ul>")
        return "".join(blocks)
    if part == "menu":
        return "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 9))) + "</ul>"
    if part == "footer":
        return f"&copy; {_words(draw, 1, 4)} &middot; {draw.choice([_sentences(draw, 2), link()])}"
    if part == "comments":
        return "".join(f"<p>{_sentences(draw, 3)}</p>" for _ in range(draw.randint(1, 5)))
    if part == "form":
        return f"<label>{_words(draw, 1, 3)}</label><input><button>{_words(draw, 1, 2)}</button>"
    return draw.choice([_sentences(draw, 3), f"<p>{_sentences(draw, 2)}</p>", f"<p>{link()}</p>" * 3, _words(draw, 1, 6)])


def _part(draw: random.Random, part: str, inside: str) -> str:
    tags, names = PARTS[part]
    tag = draw.choice(tags.split())
    named = tag in ("div", "section", "ul", "ol") or draw.random() < 0.4
    return f'<{tag} class="{draw.choice(names.split())}">{inside}</{tag}>' if named else f"<{tag}>{inside}</{tag}>"


def labelled_page(draw: random.Random) -> tuple[list[Block], list[int]]:
    """The blocks of one page, and 1 for each that belongs to its article."""
    bare = draw.random() < 0.1  # nothing but the article
    before = [] if bare else [p for p in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
    after = [] if bare else [p for p in ("advert", "comments", "sidebar", "form", "menu", "footer") if draw.random() < 0.5]
    mark = "\N{INVISIBLE SEPARATOR}"  # put before every article text, and taken away again
    article = _inside(draw, "article").replace("</", f"{mark}</")
    if not bare and draw.random() < 0.3:
        article += _part(draw, (extra := draw.choice(["advert", "comments", "sidebar", "menu"])), _inside(draw, extra))
    around = draw.random()
    if around < 0.15:  # straight in the body, at times without any tag
        article = article if around < 0.1 else f"{_sentences(draw, 6)}{mark}"
    else:
        article = f"<div>{article}</div>" if around < 0.3 else _part(draw, "article", article)
    parts = [*(_part(draw, p, _inside(draw, p)) for p in before), article]
    parts += [_part(draw, p, _inside(draw, p)) for p in after]
    blocks = page_blocks(f"<html><head><title>x</title></head><body>{''.join(parts)}</body></html>")
    blocks = [b for b in blocks if b.text.strip(mark + " ")]
    return [b._replace(text=b.text.replace(mark, "").strip()) for b in blocks], [int(mark in b.text) for b in blocks]


def labelled_pages(n: int = 1500, seed: int = 5) -> list[tuple[list[Block], list[int]]]:
    draw = random.Random(seed)
    return [labelled_page(draw) for _ in range(n)]
