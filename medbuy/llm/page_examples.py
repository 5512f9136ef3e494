"""Invented web pages with known main text, to train the extraction of main text.

Each page wraps an article and the usual surroundings in markup as sites write it: element names,
classes and ids vary, some end tags are missing, and adverts, forms or comments may sit inside the
article. All words are random letters, so a model can only learn from structure and shape.
"""

from __future__ import annotations

import random

WRAPPERS = ["<article{}>|</article>", "<main{}>|</main>", "<div{}>|</div>", "<section{}>|</section>"]
ARTICLE_BLOCKS = ["<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>", '<p><a href="/y">{}</a></p>']
MAIN_NAMES = ["content", "article", "article-body", "post", "post-content", "entry", "entry-content", "story", "main", "main-content", "text", "body-text", "page-content", "prose"]
SURROUNDINGS = {
    "nav": ["nav", "navigation", "menu", "main-menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc", "tabs", "links"],
    "header": ["header", "site-header", "masthead", "top", "topbar", "branding", "logo", "title-bar"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal", "colophon", "imprint"],
    "aside": ["sidebar", "side", "widget", "related", "recommended", "more-stories", "popular", "trending", "tags", "share", "social", "author-box"],
    "div": ["ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "sponsor", "cookie", "cookie-notice", "consent", "notice", "alert", "popup", "modal",
            "newsletter", "subscribe", "signup", "paywall", "disclaimer", "gdpr", "overlay", "outbrain"],
    "form": ["form", "search", "search-form", "contact", "login", "comment-form", "poll"],
    "section": ["comments", "comment", "comment-list", "replies", "reply", "discussion", "responses", "disqus", "reviews"],
}


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeiounrstlmd", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])


def _named(rng: random.Random, names: list[str]) -> str:
    if rng.random() < 0.25:
        return ""
    return f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"'


def _surrounding(rng: random.Random, tag: str) -> str:
    names = SURROUNDINGS[tag]
    plain = rng.random() < 0.4 and tag != "div"
    tag_name = tag if plain or rng.random() < 0.5 else "div"
    name = "" if plain else f' {rng.choice(["class", "id"])}="{rng.choice(names)}"'
    if tag in ("nav", "aside", "footer", "header") and rng.random() < 0.6:
        items = "".join(f'<li><a href="/x">{_words(rng, 1, 4)}</a>{rng.choice(["</li>", ""])}' for _ in range(rng.randint(2, 8)))
        inner = f"<ul>{items}</ul>"
    elif tag == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
    else:
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "{}", "<h3>{}</h3>"]).format(_words(rng, 1, rng.choice([5, 15, 60]))) for _ in range(rng.randint(1, 4)))
    return f"<{tag_name}{name}>{inner}</{tag_name}>"


def labelled_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page, and the texts of the blocks that belong to its article."""
    main: set[str] = set()

    def block(form: str, least: int, most: int) -> str:
        text = _words(rng, least, most)
        main.add(text)
        return form.format(text)

    parts = [block("<h1>{}</h1>", 2, 12)]
    for _ in range(rng.randint(1, 12)):
        parts.append(block(rng.choice(["<p>{}</p>"] * 6 + ARTICLE_BLOCKS), 1, rng.choice([3, 20, 120])))
        if rng.random() < 0.08:
            parts.append(_surrounding(rng, rng.choice(["div", "form", "aside"])))
    if rng.random() < 0.3:
        parts.append(_surrounding(rng, "section"))
    start, end = rng.choice(WRAPPERS[:1] * 3 + WRAPPERS).split("|")
    name = _named(rng, MAIN_NAMES)
    if start.startswith(("<div", "<section")) and not name:
        name = f' class="{rng.choice(MAIN_NAMES)}"'
    article = start.format(name) + "".join(parts) + end
    if rng.random() < 0.4:
        article = f'<div class="{rng.choice(["container", "wrapper", "row", "page", "site", "layout", "column"])}">{article}</div>'
    around = lambda tags: "".join(_surrounding(rng, t) for t in tags if rng.random() < 0.7)
    return (f"<!DOCTYPE html><html><head><title>{_words(rng, 2, 9)}</title></head><body>{around(['header', 'nav', 'div'])}{article}"
            f"{around(['section', 'aside', 'div', 'form', 'footer'])}</body></html>"), main


def labelled_pages(n: int = 500, seed: int = 11) -> list[tuple[str, set[str]]]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
