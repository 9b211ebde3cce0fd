"""Web pages with their main text marked, for training the text extractor.

Pages are put together from page parts in many layouts. All text is invented:
only tags, attributes, lengths and nesting carry information. Elements with
``data-main="yes"`` are main text with all they contain, except what is marked
``data-main="no"`` inside.
"""

from __future__ import annotations

import random

# Elements that hold an article on common page layouts.
MAIN = [
    '<article{m}>{t}</article>',
    '<main><article{m}>{t}</article>{x}</main>',
    '<main><article{m}><header><h1>{s}</h1></header>{t}</article>{x}</main>',
    '<main id="main"{m}>{t}</main>',
    '<div id="content"><div class="post-content"{m}>{t}</div>{x}</div>',
    '<div class="container"><div class="article-body"{m}>{t}</div></div>{x}',
    '<div class="page"><div class="entry content"{m}>{t}</div>{x}</div>',
    '<section class="story text"{m}>{t}</section>{x}',
    '<div id="wrapper"><div class="main"><div class="post"{m}>{t}</div>{x}</div></div>',
    '<div class="row"><div class="col"{m}>{t}</div></div>',
    '<div class="content"{m}>{t}</div>',
    '<div{m}>{t}</div>',
    '<main{m}>{t}</main>',
    '<main><div{m}>{t}</div></main>',
    '<section{m}>{t}</section>',
    '<div{c}{m}>{t}</div>',
    '<div{c}{m}>{t}</div>{x}',
    '<section{c}{m}>{t}</section>',
    '<div{c}><div{c}{m}>{t}</div>{x}</div>',
]

# Names that such elements go by.
NAMES = ["article", "body", "content", "entry", "main", "page", "post", "story", "text"]

# Parts around or inside an article that are not its text.
OTHER = [
    '<nav><ul>{l}</ul></nav>',
    '<div class="menu nav"><ul>{l}</ul></div>',
    '<ul class="breadcrumb">{l}</ul>',
    '<header><h1>{s}</h1><p>{s}</p></header>',
    '<header><h2>{s}</h2></header>',
    '<header><a href="/">{s}</a><p>{s}</p></header>',
    '<div id="header" class="masthead"><a href="/">{s}</a><p>{s}</p></div>',
    '<footer><p>{s}</p>{s}</footer>',
    '<div id="footer"><p>{s}</p><p>{p}</p></div>',
    '<aside><h2>{s}</h2><p>{p}</p><ul>{l}</ul></aside>',
    '<div class="sidebar widget"><h3>{s}</h3><p>{p}</p></div>',
    '<div class="notice">{p}</div>',
    '<div class="cookie-banner consent gdpr" role="dialog"><p>{p}</p><button>{s}</button></div>',
    '<div id="cookie-notice">{s}<a href="/privacy">{s}</a></div>',
    '<div class="ad">{p}</div>',
    '<div class="ads advert advertisement"><p>{p}</p></div>',
    '<section class="promo sponsored banner"><h3>{s}</h3><p>{p}</p></section>',
    '<form action="/search"><label>{s}</label><input name="q"><button>{s}</button></form>',
    '<form>{s}<input name="mail">{s}</form>',
    '<form><p>{p}</p><textarea></textarea><input type="submit"></form>',
    '<form class="newsletter signup subscribe"><p>{p}</p><select><option>{s}</option></select></form>',
    '<section class="comments"><h2>{s}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p><p>{s}</p></div></section>',
    '<div id="comments"><ol class="comment-list"><li><b>{s}</b><p>{p}</p></li><li><p>{p}</p></li></ol></div>',
    '<div class="discussion replies"><div class="reply"><p>{p}</p></div></div>',
    '<div class="related recommended"><h3>{s}</h3><ul>{l}</ul></div>',
    '<div class="share social"><a href="#">{s}</a><a href="#">{s}</a></div>',
    '<div class="popup modal overlay alert"><p>{p}</p></div>',
    '<div class="login search toolbar"><p>{s}</p></div>',
]

# A header inside an article holds its title, so page headers never stand there.
INSIDE = [part for part in OTHER if not part.startswith("<header")]

# What an article is made of.
TEXT = [
    '<p>{p}</p>', '<p>{p}</p>', '<p>{p}</p>', '<p>{s}</p>', '<h2>{s}</h2>', '<h3>{s}</h3>', '<p><b>{s}</b> {p}<br>{s}</p>', '<p><b>{s}<br><p>{p}</p>',
    '<p>{p} <a href="/x">{s}</a> {s} <em>{s}</em></p>', '<ul><li>{s}</li><li>{p}</li></ul>', '<ol><li>{p}</li></ol>', '<blockquote><p>{p}</p></blockquote>',
    '<table><tr><th>{s}</th><td>{s}</td></tr><tr><td>{s}</td><td>{p}</td></tr></table>', '<pre><code>{s}</code></pre>', '<figure><img src="i"><figcaption>{s}</figcaption></figure>',
    '<div><p>{p}</p></div>', '<section><h2>{s}</h2><p>{p}</p></section>', '{p}',
]


def labelled_pages(count: int = 600, seed: int = 5) -> list[str]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def fill(part: str) -> str:
        while "{" in part:
            part = part.replace("{l}", "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(2, 8))), 1)
            part = part.replace("{s}", words(1, 8), 1).replace("{p}", words(3, rng.choice([10, 20, 40, 80])), 1)
        return part

    def others(most: int, mark: str = "") -> str:
        return "".join(fill(p).replace(">", mark + ">", 1) for p in rng.sample(OTHER, rng.randint(0, most)))

    pages = []
    for _ in range(count):
        inner = [fill(p) for p in rng.choices(TEXT, k=rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 14]))]
        if rng.random() < 0.5:
            inner.insert(0, f"<h1>{words(1, 10)}</h1>")
        for part in rng.sample(INSIDE, rng.choice([0, 0, 0, 1, 2])):
            inner.insert(rng.randint(1, len(inner)), fill(part).replace(">", ' data-main="no">', 1))
        if rng.random() < 0.15:  # the article stands in the body itself
            before, after = [others(4, ' data-main="no"') for _ in range(2)]
            pages.append(f'<html><head><title>{words(2, 6)}</title></head><body data-main="yes">{before}{"".join(inner)}{after}</body></html>')
            continue
        main = rng.choice(MAIN)
        while "{c}" in main:
            main = main.replace("{c}", f' {rng.choice(["class", "id"])}="{rng.choice(NAMES)}"', 1)
        main = main.replace("{m}", ' data-main="yes"').replace("{t}", "".join(inner)).replace("{x}", others(2))
        body = others(4) + fill(main) + others(4)
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{body}</body></html>")
    return pages
